"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import pytest

from cohortflow.llm import exchange, jaccard, queries, token_groups
from cohortflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.brute_force import components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, settings


def reference_jaccard_join(texts, width, threshold_pct):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2)
        if 0
        < threshold_pct * max(len(left), len(right))
        <= 100 * min(len(left), len(right))
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    component_ids = {
        doc_id: min(component)
        for component in components(edges)
        for doc_id in component
    }
    degrees = Counter(itertools.chain(*edges))
    return [
        (n, len(shingles), component_ids.get(n, n), degrees[n])
        for n, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(rng):
    """Yield star and chain clusters of near-duplicates, plus unrelated texts sharing boilerplate."""
    boilerplate = random_words(rng, 40)
    for cluster_size in (2, 3, 8, 40):
        words = original = random_words(rng, rng.randint(30, 150)) + boilerplate * (
            cluster_size % 2
        )
        for _ in range(cluster_size):
            words = list(rng.choice([words, words, original]))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = random_words(
                    rng, rng.randrange(3)
                )
            yield rng.choice([" ", "\n", " \t"]).join(words)
    for _ in range(30):
        yield " ".join(boilerplate + random_words(rng, rng.randrange(12)))
        yield " ".join(rng.choices("aAbc", k=rng.randrange(9)))
    long_doc_words = random_words(rng, 12_000)
    yield from (" ".join(long_doc_words), " ".join(long_doc_words[300:]), "É", "é")


@pytest.mark.parametrize("counted", [False, True], ids=["classes", "counted"])
@pytest.mark.parametrize(
    "case", [(3, 90, 512, "9999999"), (5, 80, 3, "-1"), (1, 50, 2, "9999999")]
)
def test_matches_brute_force_across_group_sizes(spark, monkeypatch, case, counted):
    width, threshold_pct, group_size, broadcast_limit = case
    rng = random.Random(width)
    texts = [*generate_near_duplicates(rng), *EDGE_CASE_TEXTS * 2]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    monkeypatch.setattr(exchange, "KEYS_PER_BUCKET", 5000)
    docs_df = make_dirty_documents(spark, texts, "tokens", "digest", "n_shingles")
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result_df = jaccard.jaccard_join(
            docs_df, width, threshold_pct / 100, group_size, counted
        )
    assert_rows_equal(
        result_df,
        [
            row[: 3 + counted]
            for row in reference_jaccard_join(texts, width, threshold_pct)
        ],
    )


@pytest.mark.parametrize(
    ("stray_edits", "per_group"), [(1, 3), (6, 15)], ids=["tight", "strays"]
)
def test_large_cluster_needs_few_comparisons_per_group(
    spark, monkeypatch, stray_edits, per_group
):
    rng, pair_counts = random.Random(0), []
    original = random_words(rng, 200)
    texts = []
    for doc_id in range(4000):
        # Every 40th copy may be an outlier: it shares the cluster's tokens but is missing so many
        # words that it rarely meets the threshold.
        dropped_positions = rng.sample(
            range(0, 200, 4), 1 if doc_id % 40 else stray_edits
        )
        words = [
            word for pos, word in enumerate(original) if pos not in dropped_positions
        ]
        texts.append(" ".join([*words, str(doc_id)]))
    compare_pairs = token_groups._compare_pairs

    def compare_pairs_spy(groups, pairs, threshold):
        pair_counts.append(pairs.count())
        return compare_pairs(groups, pairs, threshold)

    monkeypatch.setattr(token_groups, "_compare_pairs", compare_pairs_spy)
    result_df = jaccard.jaccard_join(
        make_documents(spark, enumerate(texts)), 3, 0.9, group_size=20
    )
    assert (
        result_df.where("doc_id % 40 > 0").select("component_id").distinct().count()
        == 1
    )
    assert sum(pair_counts) < per_group * 4000 / 20, "all pairs would be 100 a group"


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i j", 2: "a b c d e f g h i", 3: "a b c d e f g h"}
    result_df = jaccard.jaccard_join(
        make_documents(spark, texts.items()), 1, 0.9, 1, count_links=True
    )
    assert_rows_equal(result_df, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_matches_brute_force_on_sample_data(spark, sample_tables):
    texts = dict(read_stored_rows(sample_tables, "documents", "doc_id", "text"))
    expected = [row[:3] for row in reference_jaccard_join(texts, 3, 90)]
    assert_rows_equal(queries.link_near_copies(spark, sample_tables), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)]], ids=["no rows", "no texts"]
)
def test_empty_input_and_null_texts_produce_no_links(spark, rows):
    result_df = jaccard.jaccard_join(make_documents(spark, rows), count_links=True)
    assert_rows_equal(result_df, [(doc_id, 0, doc_id, 0) for doc_id, _ in rows])

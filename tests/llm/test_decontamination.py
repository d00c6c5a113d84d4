"""Test contamination detection and the Hamming index against brute-force references."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from cohortflow.llm import decontamination, queries
from cohortflow.llm.decontamination import SearchConfig
from cohortflow.session import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    make_df_from_tuples,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(width))))


def reference_contamination(texts, items, width=5, threshold=Fraction(4, 5)):
    bags = {item_id: Counter(shingles(text, width)) for item_id, text in items}
    item_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def total_weight(bag):
        return sum(
            n * (len(bags) // item_freq.get(shingle, 1)).bit_length()
            for shingle, n in bag.items()
        )

    for doc_id, text in texts.items():
        doc_shingles = shingles(text, width)
        for item_id, bag in bags.items():
            if not bag.keys().isdisjoint(doc_shingles):
                starts = range(max(len(doc_shingles) - bag.total(), 0) + 1)
                windows = (
                    Counter(doc_shingles[start : start + bag.total()])
                    for start in starts
                )
                scores = [
                    Fraction(total_weight(window & bag), total_weight(window | bag))
                    for window in windows
                ]
                if max(scores) >= threshold:
                    yield doc_id, item_id, float(max(scores)), scores.index(max(scores))


@pytest.fixture(scope="module")
def planted():
    """Return texts and the synthetic benchmark items they contain verbatim, edited or truncated.

    Half of the items share a common template.
    """
    rng = random.Random(0)
    template = random_words(rng, 12)
    items = [
        template * (n % 2) + random_words(rng, rng.randint(5, 90)) for n in range(12)
    ]
    items += [["again", "and"] * 15, random_words(rng, 5)]
    texts = [
        " ".join(template),
        " ".join(random_words(rng, 20_000) + items[-1]),
        *EDGE_CASE_TEXTS,
    ]
    for words in map(list, items * 5):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
        padding = [random_words(rng, rng.choice([0, 0, 30])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"]).join(padding[0] + words + padding[1]).upper()
        )
    item_rows = [
        *enumerate(map(" ".join, items)),
        (90, None),
        (91, ""),
        (92, "two words"),
    ]
    return dict(enumerate(texts)), item_rows


def test_max_radius_matches_brute_force(spark, planted):
    texts, items = planted
    docs_df = make_dirty_documents(spark, texts, "size", "words")
    benchmark_df = make_df_from_tuples(spark, ITEMS_SCHEMA, items + items[:2])
    config = SearchConfig(width=3, threshold=0.6, radius=64, blocks=16)
    result_df = decontamination.find_leaks(docs_df, benchmark_df, config)
    assert_rows_equal(
        result_df.drop("distance"),
        reference_contamination(texts, items, 3, Fraction(3, 5)),
    )


def test_default_radius_finds_all_verbatim_and_most_edited_items(spark, planted):
    texts, items = planted
    leaks_df = decontamination.find_leaks(
        make_documents(spark, texts.items()),
        make_df_from_tuples(spark, ITEMS_SCHEMA, items),
    )
    actual_pairs = {row[:2] for row in collect_tuples(leaks_df)}
    expected = {row[:2]: row[2] for row in reference_contamination(texts, items)}
    edited_pairs = {pair for pair, similarity in expected.items() if similarity < 1}
    assert expected.keys() - edited_pairs <= actual_pairs <= expected.keys()
    assert len(edited_pairs) >= 8 and len(actual_pairs & edited_pairs) >= 0.9 * len(
        edited_pairs
    )


def test_recall_is_high_at_similarity_threshold(spark):
    rng = random.Random(4)
    items = [random_words(rng, 49) for _ in range(300)]
    # Replacing one word changes 5 of 45 shingles, and each text has only one candidate window.
    docs_df = make_documents(
        spark, enumerate(" ".join([*w[:24], "edit", *w[25:]]) for w in items)
    )
    result_df = decontamination.find_leaks(
        docs_df,
        make_df_from_tuples(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
    )
    leaks = collect_tuples(result_df.select("doc_id", "item_id", "similarity"))
    assert set(leaks) <= {(n, n, 0.8) for n in range(300)} and len(leaks) >= 297


def test_repeated_shingle_matches_are_capped_at_count_in_item(spark):
    rng = random.Random(1)
    texts = {n: " ".join(rng.choices("abc", k=rng.randint(2, 120))) for n in range(25)}
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 40)))) for n in range(6)]
    config = SearchConfig(width=2, threshold=0.6, radius=64, blocks=16)
    docs_df = make_documents(spark, texts.items())
    benchmark_df = make_df_from_tuples(spark, ITEMS_SCHEMA, items)
    result_df = decontamination.find_leaks(docs_df, benchmark_df, config)
    assert_rows_equal(
        result_df.drop("distance"),
        reference_contamination(texts, items, 2, Fraction(3, 5)),
    )


def test_finds_verbatim_and_edited_copies_of_long_item(spark):
    rng = random.Random(2)
    prefix, item, suffix = (random_words(rng, 30_000) for _ in range(3))
    edited = ["edit" if pos % 100 == 50 else word for pos, word in enumerate(item)]
    texts = [
        " ".join(prefix + middle + suffix) for middle in (item, edited, item[:20_000])
    ]
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = make_df_from_tuples(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    result_df = decontamination.find_leaks(docs_df, benchmark_df).drop("distance")
    n_shingles, n_changed = 30_000 - 4, 300 * 5
    assert_rows_equal(
        result_df,
        [
            (0, 7, 1.0, 30_000),
            (1, 7, (n_shingles - n_changed) / (n_shingles + n_changed), 30_000),
        ],
    )


def test_sliding_simhash_matches_per_window_simhash(spark):
    rng = random.Random(3)
    size = 9
    first_start = 5
    last_start = 13
    weights = {rng.getrandbits(64) - 2**63: rng.randint(1, 8) for _ in range(7)}
    shingle_by_pos = {
        pos: rng.choice(list(weights)) for pos in range(first_start, last_start + size)
    }
    terms_df = make_df_from_tuples(
        spark,
        "shingle long, rarity int, places array<int>",
        [
            (
                shingle,
                weights[shingle],
                [pos for pos in shingle_by_pos if shingle_by_pos[pos] == shingle],
            )
            for shingle in set(shingle_by_pos.values())
        ],
    ).selectExpr(
        "*",
        "1 doc_id",
        f"{size} size",
        f"{first_start} first_start",
        f"{last_start} last_start",
    )
    window_rows = [
        (start, shingle_by_pos[pos], weights[shingle_by_pos[pos]])
        for start in range(first_start, last_start + 1)
        for pos in range(start, start + size)
    ]
    expected_df = decontamination.simhash(
        make_df_from_tuples(spark, "start int, shingle long, weight int", window_rows),
        ["start"],
    )
    assert_rows_equal(
        decontamination.sliding_simhash(terms_df).select(expected_df.columns),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("radius", [14, SearchConfig().radius])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius):
    rng = random.Random(0)
    item_fingerprints = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 24)) for n in range(600)
    )
    probes = [rng.choice(item_fingerprints) ^ mask for mask in flip_masks]
    items_df, windows_df = (
        make_df_from_tuples(
            spark,
            f"{key} int, size int, fingerprint long",
            [(n, 1, v - 2**63) for n, v in rows],
        )
        for key, rows in (
            ("item", enumerate(item_fingerprints)),
            ("start", enumerate(probes)),
        )
    )
    pairs = [
        (n, k, (probes[n] ^ item_fingerprints[k]).bit_count())
        for n in range(600)
        for k in range(20)
    ]
    with Scratch() as scratch:
        result_df = decontamination.join_within_hamming_radius(
            windows_df, items_df, SearchConfig(radius=radius), scratch
        )
        assert_rows_equal(
            result_df.select("start", "item", "distance"),
            [p for p in pairs if p[2] <= radius],
        )


def test_report_flags_only_contaminated_sample_documents(spark, sample_tables):
    texts = dict(read_stored_rows(sample_tables, "documents", "doc_id", "text"))
    leaks = list(
        reference_contamination(
            texts, read_stored_rows(sample_tables, "benchmark", "item_id", "text")
        )
    )
    item_ids_by_doc = {
        n: sorted(item_id for doc_id, item_id, *_ in leaks if doc_id == n)
        for n in texts
    }
    assert len(leaks) > 10
    report_df = queries.find_contamination(spark, sample_tables).drop("similarity")
    assert_rows_equal(
        report_df, [(doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()]
    )


def test_report_handles_empty_tables_and_null_item_id(spark):
    text = "one two three four five six"
    docs_df = make_documents(spark, [(1, text)])
    items_df = make_df_from_tuples(spark, ITEMS_SCHEMA, [(None, text)])
    assert_rows_equal(
        decontamination.build_contamination_report(docs_df, items_df),
        [(1, True, [], 1.0)],
    )
    assert_rows_equal(
        decontamination.build_contamination_report(docs_df, items_df.limit(0)),
        [(1, False, [], None)],
    )
    assert_rows_equal(
        decontamination.build_contamination_report(docs_df.limit(0), items_df), []
    )

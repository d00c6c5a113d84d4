"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from cohortflow.llm import exchange, prefix_doubling, queries, suffix_dedup
from cohortflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, settings


def reference_suffix_dedup(texts, min_bytes):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            window = content[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), spans, deduplicated, deduplicated.decode(
            errors="replace"
        )


def generate_overlapping_texts(rng):
    """Generate texts with substrings near the length threshold repeated within and across them."""
    texts = [" ".join(random_words(rng, 200)), "ab" * 300, "é" * 120]
    for _ in range(60):
        substrings = []
        for source in rng.choices(texts, k=rng.randint(1, 5)):
            start = rng.randrange(len(source))
            substrings.append(
                source[start : start + rng.choice([20, 40, 70, 90, 100, 300])]
            )
        texts.append(
            rng.choice(["", " ", " ".join(random_words(rng, 30))]).join(substrings)
        )
    return texts


@pytest.mark.parametrize(
    ("block_bits", "crowded"), [(20, 20_000), (9, 8)], ids=["usual", "tiny"]
)
def test_removes_duplicate_substrings_of_at_least_100_bytes(
    spark, monkeypatch, block_bits, crowded
):
    rng = random.Random(block_bits)
    texts = generate_overlapping_texts(rng)
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS * 2,
        "q" * 99,
        "q" * 99,
        "r" * 100,
        "r" * 100,
        "s" * 101,
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    monkeypatch.setattr(prefix_doubling, "CROWDED_STRETCHES", crowded)
    monkeypatch.setattr(exchange, "KEYS_PER_BUCKET", 1000)
    documents_df = make_dirty_documents(spark, texts, "start", "kept", "content")
    result_df = suffix_dedup.remove_duplicate_substrings(
        documents_df, block_bits=block_bits
    )
    assert_rows_equal(result_df, reference_suffix_dedup(texts, 100))


@pytest.mark.parametrize(("min_bytes", "limit"), [(1, "9999999"), (11, "-1")])
def test_prefix_doubling_from_single_bytes_matches_reference(spark, min_bytes, limit):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(50))) for doc_id in range(40)
    }
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        result_df = suffix_dedup.remove_duplicate_substrings(
            make_documents(spark, texts.items()), min_bytes, 1, 7
        )
        assert_rows_equal(result_df, reference_suffix_dedup(texts, min_bytes))


def test_per_document_summary_matches_reference_on_sample_data(spark, small_tables):
    texts = dict(read_stored_rows(small_tables, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated, _ in reference_suffix_dedup(texts, 100)
    ]
    assert_rows_equal(queries.remove_repeated_passages(spark, small_tables), expected)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no texts"])
def test_handles_empty_input(spark, texts):
    result_df = suffix_dedup.remove_duplicate_substrings(
        make_documents(spark, texts.items())
    )
    assert_rows_equal(result_df, reference_suffix_dedup(texts, 100))

"""Test sharding by extendible hashing against a recursive bucket-splitting reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import sharding
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_dirty_documents
from tests.support import assert_rows_equal, collect_tuples


def reference_shard_split(rows, max_bytes, shard=1, depth=0):
    shard_bytes = sum(size for *_, size in rows)
    if shard_bytes <= max_bytes or len({row_hash for _, row_hash, _ in rows}) == 1:
        return [
            (doc_id, shard, depth, shard_bytes, shard_bytes > max_bytes)
            for doc_id, *_ in rows
        ]
    child_buckets = (
        [row for row in rows if row[1] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    return [
        assignment
        for bit, bucket in enumerate(child_buckets)
        for assignment in reference_shard_split(
            bucket, max_bytes, 2 * shard + bit, depth + 1
        )
    ]


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    sizes = rng.choices([0, 5, 40, 900, 1000], [5, 50, 30, 10, 1], k=600)
    return make_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *("x" * size for size in sizes)])
    )


@pytest.mark.parametrize("limit", [1000, 60_000, 10**9])
def test_splits_only_oversized_buckets(uneven, limit):
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = collect_tuples(
        uneven.select("doc_id", F.xxhash64("doc_id", "text"), size_bytes)
    )
    assert_rows_equal(
        sharding.assign_shards(uneven, limit).drop("text"),
        reference_shard_split(rows, limit),
    )


def test_adding_data_moves_rows_only_to_descendant_shards(spark):
    docs_df = make_documents(spark, [(doc_id, "x" * 10) for doc_id in range(900)])
    before, after = (
        dict(collect_tuples(sharding.assign_shards(df, 1000).select("doc_id", "shard")))
        for df in (docs_df.where("doc_id < 700"), docs_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert max(Counter(after.values()).values()) <= 100


def test_write_shards_preserves_all_rows_with_skewed_doc_id(spark, tmp_path):
    hot_key_df = make_documents(spark, [(7, f"text {i}") for i in range(100)])
    docs_df = make_dirty_documents(spark, {1: "a", 2: None}, "shard", "hash", "slot")
    docs_df = docs_df.unionByName(hot_key_df, allowMissingColumns=True)
    written_df = sharding.write_shards(docs_df, str(tmp_path / "shards"), 200)
    preserved_cols = ["doc_id", "text", "hash", "row", "`a.b`"]
    assert_rows_equal(
        written_df.select(preserved_cols),
        collect_tuples(docs_df.select(preserved_cols)),
    )
    assert written_df.where("oversized").isEmpty()
    assert (
        len(list(tmp_path.glob("*/shard=*/part-*")))
        == written_df.select("shard").distinct().count()
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert_rows_equal(
        sharding.write_shards(make_documents(spark, []), str(tmp_path / "shards")), []
    )

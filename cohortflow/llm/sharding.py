"""Sharding by extendible hashing: a bucket splits on one more hash bit only while it is too large.

A bucket's id is its hash prefix with a leading 1 bit, so the root is 1 and bucket ``n`` splits
into ``2n`` and ``2n + 1``. When the corpus grows, shards that still fit keep their id and rows
(Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979).
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.corpus import unpack_row, pack_row
from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import Scratch, materialize
from cohortflow.sources.tables import read_parquet

SHARD_BYTES = 32 << 20
HASH_BITS = 62
# Extra prefix bits per directory page, beyond the depth that uniformly sized rows would need.
SPARE_BITS = 3


class DirectoryPage(NamedTuple):
    """A materialized directory page mapping each ``depth``-bit prefix (``slot``) to its shard."""

    depth: int
    slots: DataFrame


def _row_hash() -> Column:
    """Return the row hash with a leading 1 bit. Hashing the text avoids skew from duplicate ids."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return bits.bitwiseOR(1 << HASH_BITS).alias("hash")


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _split_buckets(
    slots: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its leaf bucket, if there is one within ``max_depth`` bits.

    The leaf is the shallowest bucket that fits in ``max_bytes``, or that contains a single hash
    and so cannot be split.
    """
    depths = F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    ancestors = slots.withColumn("depth", depths).withColumn(
        "shard", F.expr(f"shiftright(slot, {max_depth} - depth)")
    )
    buckets = ancestors.groupBy("shard").agg(
        F.sum("bytes").alias("shard_bytes"),
        (F.min("low") == F.max("high")).alias("indivisible"),
    )
    eligible_buckets = buckets.where(
        (F.col("shard_bytes") <= max_bytes) | F.col("indivisible")
    )
    is_shallowest = (
        F.row_number().over(Window.partitionBy("slot").orderBy("depth")) == 1
    )
    return (
        ancestors.join(eligible_buckets, "shard")
        .withColumn("shallowest", is_shallowest)
        .where("shallowest")
        .select("slot", "shard", "depth", "shard_bytes")
    )


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> list[DirectoryPage]:
    """Build the directory pages. Only rows in buckets that are still oversized need a deeper page.

    Bytes are aggregated map-side per prefix, so several rounds of splitting cost one small
    shuffle, and a few large rows with similar hashes do not double the whole directory.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    metrics = {"rows": F.count("*"), "bytes": F.sum("bytes")}
    pages, depth = [], -1
    with Scratch() as scratch:
        pending, pending_stats = scratch.keep_measured(
            documents.select(_row_hash(), row_bytes), **metrics
        )
        while pending_stats["rows"] or not pages:
            required_bits = math.ceil(
                math.log2(max(1, (pending_stats["bytes"] or 0) / max_bytes))
            )
            min_depth, depth = depth + 1, min(
                HASH_BITS, depth + 1 + required_bits + SPARE_BITS
            )
            with_slot = pending.withColumn("slot", _hash_prefix(depth))
            slots = with_slot.groupBy("slot").agg(
                F.sum("bytes").alias("bytes"),
                F.min("hash").alias("low"),
                F.max("hash").alias("high"),
            )
            page = materialize(_split_buckets(slots, min_depth, depth, max_bytes))
            pages.append(DirectoryPage(depth, page))
            unassigned = skew_aware_join(with_slot, page, ["slot"], "left_anti").drop(
                "slot"
            )
            pending, pending_stats = scratch.keep_measured(unassigned, **metrics)
    return pages


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add the ``shard``, ``depth`` (in bits), ``shard_bytes`` and ``oversized`` columns.

    A row's size is the UTF-8 byte length of its text, or 0 if the text is null. All rows are kept,
    including those with null ids, and duplicate rows go to the same shard. A shard therefore
    exceeds ``max_bytes`` only if all its rows have the same id and text; it is then flagged
    ``oversized``. Existing columns with these four names are overwritten, and empty input returns
    an empty result.
    """

    def join_directory_page(df: DataFrame, page: DirectoryPage) -> DataFrame:
        with_slot = df.withColumn("slot", _hash_prefix(page.depth))
        joined = skew_aware_join(with_slot, page.slots, ["slot"], "left")
        page_entry = F.when(
            F.col("shard").isNotNull(), F.struct("shard", "depth", "shard_bytes")
        )
        return joined.select(
            "row", "hash", F.coalesce("entry", page_entry).alias("entry")
        )

    hashed = documents.select(
        pack_row(documents), _row_hash(), F.lit(None).alias("entry")
    )
    entry = F.col("entry")
    return unpack_row(
        reduce(join_directory_page, build_directory(documents, max_bytes), hashed),
        shard=entry["shard"],
        depth=entry["depth"],
        shard_bytes=entry["shard_bytes"],
        oversized=entry["shard_bytes"] > max_bytes,
    )


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per ``shard=<n>`` partition to a new path and read the rows back."""
    assigned = assign_shards(documents, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
    return read_parquet(documents.sparkSession, path, assigned.schema)

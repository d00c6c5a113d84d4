"""Distributed prefix doubling (Manber and Myers, "Suffix arrays", 1993) on run-length encoded ranks.

After each round, two positions have the same rank if and only if their suffixes share the first
``length`` bytes. The next round sorts and ranks the pairs ``(rank[i], rank[i + offset])``, which
nearly doubles ``length``. The rank of an equivalence class of suffixes is its earliest position
rather than its lexicographic order. This is sufficient for deduplication and keeps the table small:

- A position whose rank equals the position itself, as for every unique suffix, is not stored.
- Within a repeated substring, ranks increase with positions, so one run ``(start, end, back)``
  encodes all positions ``i`` in ``[start, end)``, each with rank ``i - back``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm import arrays
from cohortflow.llm.arrays import Ragged
from cohortflow.llm.exchange import unpack_column, packed_schema, pack_buckets
from cohortflow.llm.minimizers import (
    SuperKmers,
    max_windows_per_super_kmer,
    find_super_kmers,
)
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.session import Scratch

# The initial ranks are computed by comparing this many bytes directly.
SEED_BYTES = 32
# One UDF call handles up to 2 ** BLOCK_BITS positions; ranks are compared 2 ** TILE_BITS at a time.
BLOCK_BITS = 20
TILE_BITS = 6
# A minimizer that occurs in at least this many super-k-mers is a hot key. At most
# MAX_HOT_MINIMIZERS of them are sent to the tasks.
CROWDED_STRETCHES = 20_000
MAX_HOT_MINIMIZERS = 100_000


def split_runs_by_block(runs_df: DataFrame, block_bits: int) -> DataFrame:
    """Split ``[start, end)`` ranges at multiples of ``2 ** block_bits`` and add a ``block`` index."""
    blocks = F.sequence(
        F.shiftright("start", block_bits), F.shiftright(F.col("end") - 1, block_bits)
    )
    return runs_df.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": F.greatest("start", F.shiftleft("block", block_bits)),
            "end": F.least("end", F.shiftleft(F.col("block") + 1, block_bits)),
        }
    )


def split_texts_by_block(texts: DataFrame, width: int, block_bits: int) -> DataFrame:
    """Split ``(origin, content)`` into overlapping chunks covering each block's ``width``-grams."""
    ranges_df = texts.selectExpr(
        "*", "origin AS start", "origin + length(content) AS end"
    )
    chunk_sql = (
        f"substring(content, int(start - origin) + 1, int(end - start) + {width - 1})"
    )
    chunks_df = split_runs_by_block(ranges_df.where("start < end"), block_bits)
    return chunks_df.withColumn("content", F.expr(chunk_sql)).drop("origin", "end")


def _find_hot_minimizers(chunks_df: DataFrame, width: int) -> np.ndarray:
    """Return the minimizers frequent enough to skew a bucket, such as the end of a boilerplate line."""

    def count_frequent_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "content"):
            super_kmers = find_super_kmers(Ragged.of_bytes(batch["content"]), width)
            minimizers, counts = np.unique(
                super_kmers.anchors.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"anchor": minimizers[counts >= 8], "uses": counts[counts >= 8]}
            )

    by_minimizer = chunks_df.mapInArrow(
        count_frequent_minimizers, "anchor long, uses long"
    ).groupBy("anchor")
    hot_df = by_minimizer.agg(F.sum("uses").alias("uses")).where(
        F.col("uses") >= CROWDED_STRETCHES
    )
    top_rows = hot_df.orderBy(F.desc("uses"), "anchor").take(MAX_HOT_MINIMIZERS)
    return np.array([row.anchor for row in top_rows], np.int64).view(np.uint64)


def _split_hot_minimizers(
    super_kmers: SuperKmers, texts: Ragged, width: int, hot_minimizers: np.ndarray
) -> SuperKmers:
    """Split super-k-mers with a hot minimizer into single windows, keyed by the full window's hash."""
    is_hot = np.isin(super_kmers.anchors, hot_minimizers)
    n_splits = np.where(is_hot, super_kmers.counts, 1)
    starts = arrays.concat_ranges(super_kmers.starts, n_splits)
    is_split = np.repeat(is_hot, n_splits)
    shuffle_keys = np.repeat(super_kmers.anchors, n_splits)
    shuffle_keys[is_split] = arrays.hash_slices(
        texts.values, starts[is_split], np.full(is_split.sum(), width)
    )
    return SuperKmers(
        starts,
        np.where(is_split, 1, np.repeat(super_kmers.counts, n_splits)),
        shuffle_keys,
    )


def _run_length_encode(
    positions: np.ndarray, back: np.ndarray, block_bits: int
) -> dict[str, np.ndarray]:
    """Run-length encode ascending positions, dropping those whose rank equals their position."""
    gap_offsets = positions - np.arange(len(positions))
    is_run_start = (
        arrays.change_mask(gap_offsets)
        | arrays.change_mask(back)
        | arrays.change_mask(positions >> block_bits)
    )
    start_indices = np.flatnonzero(is_run_start)
    lengths = np.diff(start_indices, append=len(positions))
    is_duplicate = back[start_indices] > 0
    start_indices = start_indices[is_duplicate]
    return {
        "starts": positions[start_indices],
        "lengths": lengths[is_duplicate],
        "backs": back[start_indices],
    }


def compute_seed_ranks(
    texts: DataFrame, width: int, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute the rank runs for prefix length ``width`` by comparing bytes directly.

    ``texts`` is a materialized ``(origin, content)`` table. Windows are grouped into super-k-mers,
    deduplicated within each block and shuffled by minimizer. Identical windows end up in the same
    bucket, where each is ranked by its earliest occurrence.
    """
    record_bytes = width + max_windows_per_super_kmer(width)
    chunks_df = split_texts_by_block(texts, width, block_bits)
    hot_minimizers = _find_hot_minimizers(chunks_df, width)
    max_position = texts.selectExpr("nvl(max(origin + length(content)), 1)").first()[0]
    n_buckets = math.ceil(2 * max_position / (1 << block_bits))

    def build_records(
        block: pa.Table,
    ) -> tuple[SuperKmers, np.ndarray, np.ndarray, np.ndarray]:
        """Return the super-k-mers, their records (bytes and count), positions and first occurrences."""
        block = block.sort_by("start")
        content = Ragged.of_bytes(block["content"])
        super_kmers = _split_hot_minimizers(
            find_super_kmers(content, width), content, width, hot_minimizers
        )
        records = arrays.sliding_byte_view(content.values, f"V{record_bytes}")[
            super_kmers.starts
        ]
        byte_matrix = records.view(np.uint8).reshape(-1, record_bytes)
        byte_matrix *= np.tri(record_bytes, k=width - 2, dtype=np.uint8)[
            super_kmers.counts
        ]
        byte_matrix[:, -1] = super_kmers.counts
        text_indices, offsets = super_kmers.locate(content)
        positions = block["start"].to_numpy()[text_indices] + offsets
        return (
            super_kmers,
            records,
            positions,
            positions[arrays.first_occurrence_indices(arrays.factorize(records))],
        )

    def pack_runs_by_block(runs: dict[str, np.ndarray]) -> pa.Table:
        return pa.table(pack_buckets(runs["starts"] >> block_bits, **runs))

    def emit_first_occurrences(block: pa.Table) -> pa.Table:
        super_kmers, records, positions, first_positions = build_records(block)
        is_first = positions == first_positions
        buckets = super_kmers.anchors[is_first] % np.uint64(n_buckets)
        return pa.table(
            pack_buckets(
                buckets, records=records[is_first], positions=positions[is_first]
            )
        )

    def encode_local_duplicates(block: pa.Table) -> pa.Table:
        super_kmers, _, positions, first_positions = build_records(block)
        is_duplicate = positions != first_positions
        counts = super_kmers.counts[is_duplicate]
        back = np.repeat((positions - first_positions)[is_duplicate], counts)
        return pack_runs_by_block(
            _run_length_encode(
                arrays.concat_ranges(positions[is_duplicate], counts), back, block_bits
            )
        )

    def rank_windows(bucket: pa.Table) -> pa.Table:
        records = unpack_column(bucket, "records", "u1")
        starts = unpack_column(bucket, "positions", "i8")
        order = np.argsort(starts)
        counts = records[record_bytes - 1 :: record_bytes][order]
        positions = arrays.concat_ranges(starts[order], counts)
        windows = arrays.sliding_byte_view(records, f"V{width}")[
            arrays.concat_ranges(order * record_bytes, counts)
        ]
        ranks = positions[arrays.first_occurrence_indices(arrays.factorize(windows))]
        return pack_runs_by_block(
            _run_length_encode(positions, positions - ranks, block_bits)
        )

    def merge_block_runs(key: tuple[pa.Scalar], packed_runs: pa.Table) -> pa.Table:
        block_start = key[0].as_py() << block_bits
        back = np.zeros(1 << block_bits, np.int64)
        starts, lengths, backs = (
            unpack_column(packed_runs, name, "i8") for name in run_columns
        )
        back[arrays.concat_ranges(starts - block_start, lengths)] = np.repeat(
            backs, lengths
        )
        offsets = np.flatnonzero(back)
        intra_block = offsets[back[offsets] <= offsets]
        back[intra_block] += back[intra_block - back[intra_block]]
        runs = _run_length_encode(block_start + offsets, back[offsets], block_bits)
        ends = runs["starts"] + runs["lengths"]
        return pa.table({"start": runs["starts"], "end": ends, "back": runs["backs"]})

    run_columns = ("starts", "lengths", "backs")
    by_block = chunks_df.groupBy("block")
    run_schema = packed_schema(*run_columns)
    first_occurrences_df = by_block.applyInArrow(
        emit_first_occurrences, packed_schema("records", "positions")
    )
    ranked_df = first_occurrences_df.groupBy("bucket").applyInArrow(
        rank_windows, run_schema
    )
    all_runs_df = ranked_df.union(
        by_block.applyInArrow(encode_local_duplicates, run_schema)
    )
    return all_runs_df.groupBy("bucket").applyInArrow(
        merge_block_runs, "start long, end long, back long"
    )


def _build_rank_pairs(runs_df: DataFrame, offset: int, block_bits: int) -> DataFrame:
    """Build runs ``(start, end, near, far)`` that encode rank pairs ``(i - near, i + offset - far)``."""
    start, end, back, near, far = map(F.col, ("start", "end", "back", "near", "far"))
    halves_df = runs_df.select(
        explode_structs(
            make_struct(start=start, end=end, near=back, far=0),
            make_struct(start=start - offset, end=end - offset, near=0, far=back),
        )
    )
    start_event = make_struct(at=start, near=near, far=far)
    end_event = make_struct(at=end, near=-near, far=-far)
    deltas_df = (
        split_runs_by_block(halves_df, block_bits)
        .repartition("block")
        .select("block", explode_structs(start_event, end_event))
        .groupBy("block", "at")
        .agg(F.sum("near").alias("near"), F.sum("far").alias("far"))
        .where("near <> 0 OR far <> 0")
    )
    block_window = Window.partitionBy("block").orderBy("at")
    return deltas_df.select(
        F.col("at").alias("start"),
        F.lead("at").over(block_window).alias("end"),
        F.sum("near").over(block_window).alias("near"),
        F.sum("far").over(block_window).alias("far"),
    ).where("near > 0 OR far > 0")


# For each endpoint in a tile's ``ends``, the minimum ``near`` among the ``spans`` that cover it.
LEVELS_SQL = """
    transform(ends, low -> struct(
        low AS low,
        array_min(filter(spans, span -> span.start <= low AND low < span.end).near) AS earliest
    ))
"""
LEVEL_CHANGES_SQL = (
    "filter(levels, (level, i) -> NOT level.earliest <=> get(levels, i - 1).earliest)"
)


def _rerank(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank each position by the earliest position that has the same rank pair.

    If both halves have the same back-reference distance, the pair first occurs at that distance.
    The remaining pairs are sorted by rank: two pairs are equal if they have the same first rank and
    ``near - far``, and the earliest has the smallest ``near``. Duplicate spans are pre-aggregated
    before they are compared.
    """
    resolved_df = pairs_df.where("near = far").selectExpr(
        "start", "end", "near AS back"
    )
    rank_ranges_df = pairs_df.where("near <> far").selectExpr(
        "start - near AS start", "end - near AS end", "near", "near - far AS slant"
    )
    tiled_df = split_runs_by_block(rank_ranges_df, TILE_BITS)
    earliest_df = scratch.keep(
        tiled_df.groupBy("block", "slant", "start", "end")
        .agg(F.min("near").alias("near"), F.count("*").alias("copies"))
        .groupBy("block", "slant")
        .agg(
            F.expr("collect_list(struct(start, end, near)) AS spans"),
            F.sum("copies").alias("n"),
        )
        .where("n > 1")
        .withColumn("ends", F.sort_array(F.array_union("spans.start", "spans.end")))
        .withColumn("levels", F.expr(LEVELS_SQL))
        .withColumn("levels", F.expr(LEVEL_CHANGES_SQL))
        .withColumn("high", F.expr("slice(levels.low, 2, size(levels))"))
        .selectExpr(
            "block", "slant", "inline(arrays_zip(levels.low, high, levels.earliest))"
        )
        .dropna()
    )
    reranked_df = (
        skew_aware_join(tiled_df, earliest_df, ["block", "slant"])
        .where("start < high AND low < end AND near > earliest")
        .selectExpr(
            "greatest(start, low) + near AS start",
            "least(end, high) + near AS end",
            "near - earliest AS back",
        )
    )
    return resolved_df.union(reranked_df)


def find_repeated_runs(
    texts: DataFrame, min_bytes: int, scratch: Scratch, seed_bytes: int, block_bits: int
) -> DataFrame:
    """Return the runs of positions whose next ``min_bytes`` bytes also occur at an earlier position.

    ``texts`` is a materialized ``(origin, content)`` table that places byte strings at global
    offsets with gaps between them. Iteration stops when the prefix length reaches ``min_bytes``, or
    earlier if every rank is unique.
    """
    length = min(seed_bytes, min_bytes)
    runs_df, n_runs = scratch.keep_counted(
        compute_seed_ranks(texts, length, block_bits)
    )
    while n_runs and length < min_bytes:
        offset = min(length, min_bytes - length)
        previous_runs_df = runs_df
        with Scratch() as round_scratch:
            pairs_df = round_scratch.keep(
                _build_rank_pairs(runs_df, offset, block_bits)
            )
            runs_df, n_runs = scratch.keep_counted(_rerank(pairs_df, round_scratch))
        scratch.release(previous_runs_df)
        length += offset
    return runs_df

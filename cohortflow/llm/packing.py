"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing is solved on the histogram of chunk lengths, whose size is bounded by the sequence length
(Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination",
2021). The resulting patterns are then joined back to the chunks on their rank by length.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import arrays, tokens
from cohortflow.llm.arrays import Ragged
from cohortflow.llm.corpus import deduplicate_by_id, unpack_row, pack_row
from cohortflow.llm.tasks import ship_library
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.numbering import number_by_key
from cohortflow.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
# Ranks are binned into this many equal-width buckets, which turns a range join into an equi-join.
RANK_BUCKETS = 16_384
SLOT_COLUMNS = (
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
    "filled",
)


class Pattern(NamedTuple):
    """A layout of ``(length, repeats)`` chunks shared by ``count`` sequences."""

    contents: tuple[tuple[int, int], ...]
    count: int

    @property
    def filled(self) -> int:
        """The number of tokens in one sequence with this layout."""
        return sum(length * repeats for length, repeats in self.contents)

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern of ``count`` sequences with one more chunk, no longer than any before it."""
        *head, (last_length, repeats) = self.contents
        tail = (
            [(last_length, repeats + 1)]
            if last_length == length
            else [(last_length, repeats), (length, 1)]
        )
        return Pattern((*head, *tail), count)


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_tokens`` ids.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, with the token ids encoded as little-endian
    32-bit integers. A null or empty text yields one chunk containing only ``end_id``, and long texts
    are not truncated. Document ids are handled by :func:`deduplicate_by_id`, and other columns are
    ignored. Every executor must be able to read the ``vocabulary`` file.
    """
    vocabulary = vocabulary or tokens.default_vocabulary_path()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            token_ids = tokens.encoder(vocabulary).encode(batch["text"], end_id)
            chunk_counts = -(-token_ids.lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = (
                arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * max_tokens
            )
            chunks = Ragged(
                token_ids.values,
                np.append(
                    token_ids.offsets[doc_indices] + starts, len(token_ids.values)
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": chunks.lengths,
                    "doc_tokens": token_ids.lengths[doc_indices],
                    "ids": chunks.to_binary(),
                }
            )

    ship_library(documents.sparkSession)
    texts_df = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts_df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        chunk_batches, schema
    )


def shortest_pack_first(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the sequences with the most remaining capacity.

    If no sequence has enough capacity, new ones are filled with as many chunks of that length as
    fit, as if the chunks were placed one at a time. Each length adds at most two patterns,
    regardless of its count.
    """
    by_capacity: list[list[Pattern]] = [[] for _ in range(max_tokens + 1)]
    for length, count in sorted(histogram.items(), reverse=True):
        for capacity in range(max_tokens, length - 1, -1):
            while count and by_capacity[capacity]:
                pattern = by_capacity[capacity].pop()
                n_assigned = min(count, pattern.count)
                if n_assigned < pattern.count:
                    by_capacity[capacity].append(
                        pattern._replace(count=pattern.count - n_assigned)
                    )
                by_capacity[capacity - length].append(
                    pattern.extended(length, n_assigned)
                )
                count -= n_assigned
        max_repeats = max_tokens // length
        for repeats, n_sequences in (
            (max_repeats, count // max_repeats),
            (count % max_repeats, 1),
        ):
            if repeats and n_sequences:
                pattern = Pattern(((length, repeats),), n_sequences)
                by_capacity[max_tokens - pattern.filled].append(pattern)
    return [pattern for patterns in by_capacity for pattern in patterns]


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Build a lookup table from chunk rank ranges to placements, one row per pattern and length."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset, filled = 0, pattern.filled
        for length, repeats in pattern.contents:
            n_chunks = pattern.count * repeats
            slots.append((length, n_chunks, first_sequence, offset, repeats, filled))
            offset += length * repeats
        first_sequence += pattern.count
    _, n_chunks, *placement = np.array(sorted(slots), np.int64).reshape(-1, 6).T
    end_ranks = np.cumsum(n_chunks)
    return pa.table([end_ranks - n_chunks, end_ranks, *placement], names=SLOT_COLUMNS)


def pack_pieces(chunks_df: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each chunk's ``sequence_id``, its ``offset`` in that sequence and the sequence's ``padding``.

    A sequence is padded to ``max_tokens`` unless its length is a power of two. Chunks of equal
    length are ranked by ``doc_id`` and ``start`` in a range-partitioned sort, so the result does not
    depend on input partitioning and a frequent length is spread across tasks. Token ids and any
    other columns bypass the sort and are preserved, except that existing columns with the three
    output names are overwritten. Empty input returns no rows.
    """
    sort_keys = ["length", "doc_id", "start"]
    chunk_id = F.monotonically_increasing_id().alias("piece")
    materialized_df = materialize(
        chunks_df.select(*sort_keys, chunk_id, pack_row(chunks_df))
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"a piece must have from 1 to {max_tokens} tokens")
    ranked_df = number_by_key(
        materialized_df.drop("row"), [*sort_keys, "piece"], "rank"
    )

    bucket_size = max(1, sum(histogram.values()) // RANK_BUCKETS)
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, max_tokens))
    )
    slot_buckets = F.expr(
        f"explode(sequence(first_rank div {bucket_size}, (end_rank - 1) div {bucket_size}))"
    )
    # Small enough to broadcast: at most 2 * max_tokens patterns of sqrt(2 * max_tokens) lengths,
    # and 2 * RANK_BUCKETS buckets.
    placements_df = (
        ranked_df.withColumn("zone", F.expr(f"rank div {bucket_size}"))
        .join(F.broadcast(slots_df.withColumn("zone", slot_buckets)), "zone")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
            f"if(bit_count(filled) = 1, 0, {max_tokens} - filled) AS padding",
        )
    )
    joined_df = skew_aware_join(materialized_df, materialize(placements_df), ["piece"])
    return unpack_row(
        joined_df, **{name: F.col(name) for name in placements_df.columns[1:]}
    )


def assemble_sequences(packed_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and the start ``offsets`` of its chunks."""
    grouped_df = packed_df.groupBy("sequence_id", "padding").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    pad_bytes = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()), F.col("padding").cast("int")
        )
    )
    token_bytes = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        F.concat(token_bytes, pad_bytes).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )

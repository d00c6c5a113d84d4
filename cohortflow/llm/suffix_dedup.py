"""Exact byte-level substring deduplication: remove passages that occur earlier in the corpus.

Suffixes are ranked by :mod:`cohortflow.llm.prefix_doubling`. A prefilter first skips text that
cannot contain a duplicate: a window whose minimizer occurs once in the corpus is unique, so only
regions around repeated minimizers are ranked. The prefilter has no false negatives, and suffix
ranks alone determine what is removed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm import arrays, prefix_doubling
from cohortflow.llm.arrays import Ragged
from cohortflow.llm.corpus import deduplicate_by_id, total_text_bytes
from cohortflow.llm.exchange import DuplicateKeyFinder
from cohortflow.llm.minimizers import max_windows_per_super_kmer, find_super_kmers
from cohortflow.llm.prefix_doubling import (
    BLOCK_BITS,
    SEED_BYTES,
    split_runs_by_block,
    split_texts_by_block,
)
from cohortflow.llm.tasks import ship_library
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.numbering import with_running_total
from cohortflow.session import Scratch, materialize

MIN_REPEAT_BYTES = 100

# Concatenates the bytes outside the removed spans. The casts copy bytes without decoding them.
KEPT_BYTES_SQL = """
    binary(array_join(zip_with(
        array_prepend(removed.end, 0L),
        array_append(removed.start, n_bytes),
        (low, high) -> string(substring(content, int(low) + 1, int(high - low)))
    ), ''))
"""


def _text_as_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("content")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte spans ``(doc_id, start, end)`` within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.coalesce(prev_max_end, F.lit(-1)) < F.col("start")
    return (
        spans.withColumn("opens", F.when(starts_new_span, F.col("start")))
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )


def _find_candidate_regions(
    texts: DataFrame, min_bytes: int, block_bits: int
) -> DataFrame:
    """Return spans that cover every occurrence of every duplicated ``min_bytes`` window."""
    expected_keys = 2 * total_text_bytes(texts) / max_windows_per_super_kmer(min_bytes)
    duplicate_finder = DuplicateKeyFinder(
        expected_keys, {"doc_id": "i8", "start": "i4", "windows": "i4"}
    )

    def emit_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "content"):
            content = Ragged.of_bytes(batch["content"])
            super_kmers = find_super_kmers(content, min_bytes)
            row_indices, starts = super_kmers.locate(content)
            starts += batch["start"].to_numpy()[row_indices]
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            yield duplicate_finder.send(
                super_kmers.anchors,
                doc_id=doc_ids,
                start=starts,
                windows=super_kmers.counts,
            )

    def find_candidate_spans(bucket: pa.Table) -> pa.Table:
        duplicates = duplicate_finder.receive(bucket)
        starts = duplicates["start"].astype("i8")
        ends = starts + duplicates["windows"] + min_bytes - 1
        return pa.table({"doc_id": duplicates["doc_id"], "start": starts, "end": ends})

    contents = texts.select(
        "doc_id", F.lit(0).cast("long").alias("origin"), _text_as_bytes()
    )
    chunks = split_texts_by_block(contents, min_bytes, block_bits)
    buckets = chunks.mapInArrow(emit_minimizers, duplicate_finder.schema).groupBy(
        "bucket"
    )
    return _merge_spans(
        buckets.applyInArrow(find_candidate_spans, "doc_id long, start long, end long")
    )


def _map_runs_to_spans(
    runs: DataFrame, regions: DataFrame, min_bytes: int, block_bits: int
) -> DataFrame:
    """Map runs of global positions to document spans, using each run's closest preceding region."""
    global_regions = regions.selectExpr(
        "doc_id",
        "origin - start AS shift",
        "origin AS start",
        "origin + end - start AS end",
    )
    intervals = split_runs_by_block(
        global_regions.unionByName(runs, allowMissingColumns=True), block_bits
    )
    block_window = Window.partitionBy("block").orderBy(
        "start", F.asc_nulls_first("back")
    )
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(block_window)
        for name in ("doc_id", "shift")
    }
    duplicate_spans = (
        intervals.withColumns(forward_filled)
        .where(F.col("back").isNotNull())
        .selectExpr(
            "doc_id", "start - shift AS start", f"end - shift + {min_bytes - 1} AS end"
        )
    )
    return _merge_spans(duplicate_spans)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    seed_bytes: int = SEED_BYTES,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, removed, kept, text)``.

    A byte is removed if it is in a substring of ``min_bytes`` UTF-8 bytes that also starts earlier:
    in a document with a smaller id, or at a lower offset in the same one. Occurrences may overlap,
    are matched against the original input, and never cross documents. ``removed`` lists the
    maximal spans ``(start, end)``, ``kept`` holds the remaining bytes, and ``text`` decodes them,
    with U+FFFD for any truncated character.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and among
    identical texts the one with the smallest id is kept. Ids are handled by
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns an empty result.
    ``seed_bytes`` and ``block_bits`` control how the work is divided and do not affect the result.
    """
    if min(min_bytes, seed_bytes) < 1 or seed_bytes > 256:
        raise ValueError("min_bytes must be positive, and seed_bytes from 1 to 256")
    ship_library(documents.sparkSession)
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    contents = texts.select("doc_id", _text_as_bytes())
    with Scratch() as scratch:
        candidates = scratch.keep(_find_candidate_regions(texts, min_bytes, block_bits))
        padded_length = F.col("end") - F.col("start") + 1
        regions = scratch.keep(
            with_running_total(candidates, ["doc_id", "start"], padded_length, "origin")
        )
        region_contents = scratch.keep(
            skew_aware_join(contents, regions, ["doc_id"]).selectExpr(
                "origin",
                "substring(content, int(start) + 1, int(end - start)) AS content",
            )
        )
        runs = prefix_doubling.find_repeated_runs(
            region_contents, min_bytes, scratch, seed_bytes, block_bits
        )
        removed_spans = materialize(
            _map_runs_to_spans(runs, regions, min_bytes, block_bits)
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
            )
        )
    return (
        skew_aware_join(contents, removed_spans, ["doc_id"], "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn("n_bytes", F.length("content").cast("long"))
        .selectExpr("doc_id", "n_bytes", "removed", f"{KEPT_BYTES_SQL} AS kept")
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )

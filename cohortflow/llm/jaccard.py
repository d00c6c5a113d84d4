"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and the matrix records which shingles
(tokens) occur in which group. A document's overlap with the union of a group is an upper bound on
its overlap with any member, so only groups where that bound meets the threshold are searched (Li,
Yu and Koudas, "LES3: Learning-based exact set similarity search", 2021). The steps are:

1. Bound each document's overlap with all others, and prune those with too many unique shingles.
2. Deduplicate the remaining sets and group them by their smallest shared shingle.
3. Read the matrix by column: a group is a candidate only if it has one of a query's rarest shingles.
4. For each candidate pair of groups, compute the bound per query and verify the queries that pass.

Every filter is conservative, so there are no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import arrays, token_groups
from cohortflow.llm.arrays import Ragged
from cohortflow.llm.corpus import deduplicate_by_id, total_text_bytes
from cohortflow.llm.exchange import (
    DuplicateKeyFinder,
    unpack_column,
    packed_schema,
    pack_buckets,
)
from cohortflow.llm.set_groups import meets_threshold
from cohortflow.llm.tasks import ship_library
from cohortflow.operators.joins import skew_aware_join, with_group_totals
from cohortflow.session import Scratch, materialize

# Average size of a word and its space in typical prose. Only used to size the buckets in step 1.
BYTES_PER_WORD = 6


def shingle_sets(column: pa.Array, width: int) -> Ragged:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    texts = Ragged.of_bytes(column)
    words, lengths = arrays.find_words(texts)
    lowercased = texts.values | arrays.is_upper(texts.values) * np.uint8(0x20)
    hashes = arrays.hash_slices(lowercased, words.values, lengths)
    # Pad each text with blank words so that one shorter than the width still yields a shingle.
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = arrays.mix64(
            shingles * arrays.GOLDEN_RATIO_64 + hashes[shift : shift + len(shingles)]
        )
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(column))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = [
        np.sort(shingles[start:end]) for start, end in zip(starts, starts + counts)
    ]
    sets = Ragged.of_lengths(np.concatenate(sorted_shingles), counts)
    return sets.where(arrays.change_mask(sets.values) | arrays.change_mask(sets.owners))


def _count_shared_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return an upper bound on each document's number of shared shingles, and their minimum tag."""
    finder = DuplicateKeyFinder(
        total_text_bytes(texts_df) / BYTES_PER_WORD, {"doc_id": "i8"}
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            sets = shingle_sets(batch["text"], width)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.lengths)
            yield finder.send(sets.values, doc_id=doc_ids)

    def aggregate_by_doc(
        doc_ids: np.ndarray, counts: np.ndarray, tags: np.ndarray
    ) -> dict[str, np.ndarray]:
        starts = arrays.run_starts(doc_ids)
        return {
            "doc_id": doc_ids[starts],
            "n_shared": np.add.reduceat(counts, starts, dtype=np.int32),
            "min_tag": np.minimum.reduceat(tags, starts).astype(np.int32),
        }

    def compute_partial_counts(rows: pa.Table) -> pa.Table:
        shared = finder.receive(rows)
        partials = aggregate_by_doc(
            shared["doc_id"], np.ones(len(shared["tag"]), np.int32), shared["tag"]
        )
        buckets = arrays.mix64(partials["doc_id"].view(np.uint64)) % np.uint64(
            finder.buckets
        )
        return pa.table(pack_buckets(buckets, **partials))

    def merge_partial_counts(rows: pa.Table) -> pa.Table:
        doc_ids = unpack_column(rows, "doc_id", "i8")
        order = np.argsort(doc_ids)
        partials = (
            unpack_column(rows, name, "i4")[order] for name in ("n_shared", "min_tag")
        )
        return pa.table(aggregate_by_doc(doc_ids[order], *partials))

    return (
        texts_df.mapInArrow(emit_shingles, finder.schema)
        .groupBy("bucket")
        .applyInArrow(
            compute_partial_counts, packed_schema("doc_id", "n_shared", "min_tag")
        )
        .groupBy("bucket")
        .applyInArrow(merge_partial_counts, "doc_id long, n_shared int, min_tag int")
    )


def _build_set_profiles(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's set size, with ``tokens`` and their ``digest`` for candidates only."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            sets = shingle_sets(batch["text"], width)
            is_candidate = meets_threshold(
                batch["n_shared"].to_numpy(), sets.lengths, threshold
            )
            min_tags = np.repeat(batch["min_tag"].to_numpy(), sets.lengths)
            min_shingles = sets.where(DuplicateKeyFinder.tag(sets.values) == min_tags)
            min_hash = np.zeros(len(batch), np.int64)
            min_hash[min_shingles.owners] = min_shingles.values.view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "min_hash": min_hash,
                    "tokens": sets.where(
                        np.repeat(is_candidate, sets.lengths)
                    ).to_binary(),
                }
            )

    shared_counts_df = materialize(_count_shared_shingles(texts_df, width))
    return (
        skew_aware_join(texts_df, shared_counts_df, ["doc_id"], "left")
        .fillna(0, ["n_shared", "min_tag"])
        .mapInArrow(
            build_profiles, "doc_id long, n_shingles long, min_hash long, tokens binary"
        )
        .withColumn(
            "digest", F.when(F.length("tokens") > 0, F.unhex(F.sha2("tokens", 256)))
        )
    )


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_size: int = token_groups.GROUP_SIZE,
    count_links: bool = False,
) -> DataFrame:
    """Return a materialized ``(doc_id, n_shingles, component_id)`` row for every document.

    Each document is represented by its set of ``width``-word shingles, split on ASCII whitespace
    and with A to Z lowercased; a shorter text is a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, in exact arithmetic. ``component_id`` is the
    smallest id in the connected component. ``count_links`` adds ``n_links``, the number of directly
    linked documents including exact duplicates; its cost is quadratic in the number of groups that
    a cluster of similar documents spans.

    A text that is null or has no words has no shingles and no links. Long texts are not truncated,
    ids are handled by :func:`deduplicate_by_id`, other columns are ignored, and empty input returns
    no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    ship_library(documents.sparkSession)
    texts_df = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    with Scratch() as scratch:
        profiles_df = scratch.keep(
            _build_set_profiles(texts_df, width, exact_threshold)
        )
        sets_df = scratch.keep(
            profiles_df.where(F.col("digest").isNotNull())
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("set_id"),
                F.count("*").alias("copies"),
                F.min("min_hash").alias("min_hash"),
                F.any_value("tokens").alias("tokens"),
            )
        )
        components_df, links_df = token_groups.find_similarity_components(
            sets_df, exact_threshold, group_size, count_links, scratch
        )
        component_ids_df = with_group_totals(
            components_df, "label", smallest=F.min("node")
        )
        degrees_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
        digest_lookup_df = scratch.keep(
            sets_df.join(
                component_ids_df.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
            .join(degrees_df, "set_id", "left")
            .selectExpr(
                "digest",
                "nvl(smallest, set_id) AS component_id",
                "copies - 1 + nvl(links, 0) AS n_links",
            )
        )
        columns = ["doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id"]
        columns += ["nvl(n_links, 0) AS n_links"] if count_links else []
        return materialize(
            skew_aware_join(
                profiles_df, digest_lookup_df, ["digest"], "left"
            ).selectExpr(*columns)
        )

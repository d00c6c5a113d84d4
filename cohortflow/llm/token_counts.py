"""Count the tokens of each document in flat token files that have no index.

Each file is a sequence of fixed-width token ids, with an end-of-document id after each document.
Blocks are scanned for that id independently. A prefix scan over per-block summaries then gives each
block the number of preceding documents and the start offset of the document that extends into it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.tasks import (
    list_file_blocks,
    open_file,
    ship_library,
    repartition_tasks,
)
from cohortflow.session import materialize

BLOCK_TOKENS = 4 << 20
# The prefix scan runs within segments of this many blocks and then across segments, so that a
# single huge file does not put all its blocks into one window partition.
SEGMENT_BLOCKS = 4096


def _find_document_ends(
    blocks: DataFrame, end_id: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return the token offsets at which documents end in each block. EOF also ends a document."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = row["file"]
            start = row["block"] * block_tokens
            file_tokens, trailing_bytes = divmod(row["file_bytes"], dtype.itemsize)
            if trailing_bytes:
                raise ValueError(
                    f"{path} ends within a token of {dtype.itemsize} bytes"
                )
            count = min(block_tokens, file_tokens - start)
            with open_file(path) as file:
                content = file.read_at(count * dtype.itemsize, start * dtype.itemsize)
            ids = np.frombuffer(content, dtype)
            ends = start + np.flatnonzero(ids == end_id) + 1
            is_truncated = bool(start + count == file_tokens and ids[-1] != end_id)
            ends = np.append(ends, file_tokens) if is_truncated else ends
            result = {
                "file": path,
                "block": row["block"],
                "ends": ends,
                "cut_short": is_truncated,
            }
            yield pa.record_batch({name: [value] for name, value in result.items()})

    schema = "file string, block long, ends array<long>, cut_short boolean"
    return repartition_tasks(blocks, "file", "block").mapInArrow(scan_blocks, schema)


def _exclusive_prefix_scan(
    summaries: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Return the sum of ``documents`` and the maximum ``last_end`` over each row's preceding rows."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *partition_cols,
        order_col,
        F.coalesce(F.sum("documents").over(window), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last_end").over(window), F.lit(0)).alias("last_end"),
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    segment_blocks: int = SEGMENT_BLOCKS,
) -> DataFrame:
    """Return ``(file, ordinal, start, n_tokens, terminated)`` for each document under ``path``.

    ``ordinal`` and ``start`` are the zero-based document index and token offset within the file,
    and ``n_tokens`` excludes the ``end_id``. Two consecutive end ids delimit an empty document, and
    a document may span any number of blocks. Tokens after a file's last ``end_id`` form a document
    with ``terminated`` false. Empty files yield no rows, and a file that ends mid-token is an error.
    """
    ship_library(spark)
    token_dtype = np.dtype(dtype)
    blocks = list_file_blocks(spark, path, block_tokens * token_dtype.itemsize)
    document_ends = materialize(
        _find_document_ends(blocks, end_id, token_dtype, block_tokens).selectExpr(
            "*", "size(ends) AS documents", "array_max(ends) AS last_end"
        )
    )
    summaries = document_ends.withColumn(
        "segment", F.expr(f"block div {segment_blocks}")
    )
    segments = summaries.groupBy("file", "segment").agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    block_offsets = (
        _exclusive_prefix_scan(summaries, ["file", "segment"], "block")
        .alias("near")
        .join(
            _exclusive_prefix_scan(segments, ["file"], "segment").alias("far"),
            ["file", "segment"],
        )
        .selectExpr(
            "file",
            "block",
            "near.documents + far.documents AS earlier",
            "greatest(near.last_end, far.last_end) AS open_since",
        )
    )
    starts_expr = "array_prepend(slice(ends, 1, documents - 1), open_since)"
    return (
        document_ends.where("documents > 0")
        .join(block_offsets, ["file", "block"])
        .select(
            "*", F.posexplode(F.arrays_zip(F.expr(starts_expr).alias("starts"), "ends"))
        )
        .withColumn("terminated", F.expr("NOT (cut_short AND pos = documents - 1)"))
        .selectExpr(
            "file",
            "earlier + pos AS ordinal",
            "col.starts AS start",
            "col.ends - col.starts - int(terminated) AS n_tokens",
            "terminated",
        )
    )

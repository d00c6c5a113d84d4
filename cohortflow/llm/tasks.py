"""Helpers for Python tasks: shipping this library to executors and reading file byte ranges."""

import io
import zipfile
from importlib import resources
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import new_scratch_path
from cohortflow.sources import files

_SHIPPED_CONTEXTS = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors so that it need not be installed there."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        directories = [("cohortflow", resources.files("cohortflow"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    files.remove_at_exit(spark, path)
    spark.sparkContext.addPyFile(files.qualify_path(spark, path).removeprefix("file:"))
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path listed by Spark to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(path: str) -> io.RawIOBase:
    """Open a file on shared storage for random-access reads."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def list_file_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """List ``(file, file_bytes, block)`` for each file block under a path, without reading data."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    last_block = F.expr(f"(length - 1) div {block_bytes}")
    return (
        reader.load(files.literal(path))
        .where(F.col("length") > 0)
        .select(
            F.col("path").alias("file"),
            F.col("length").alias("file_bytes"),
            F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        )
    )


def repartition_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows that are expensive to process across all shuffle partitions.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce
    the rows into a single task based on their size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

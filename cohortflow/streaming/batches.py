"""Shared helpers for streaming jobs: the file source, triggers and deduplication."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortflow.session import unless_set
from cohortflow.sources import files
from cohortflow.sources.versions import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` or its subdirectories."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(files.literal(folder))
    )


def get_output_table(
    spark: SparkSession, destination: str, name: str
) -> VersionedTable:
    """Return the named output table under a streaming job's destination."""
    return VersionedTable(spark, f"{destination}/{name}")


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    destination: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint at ``destination``.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available data
    and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{destination}/_progress")
        .trigger(**trigger)
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is set."""
    return unless_set(spark, {STATE_STORE_SETTING: ROCKSDB_PROVIDER})


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. There is no watermark because duplicates can arrive at
    any time, so state is unbounded: start the stream within :func:`use_rocksdb_state_store`.
    """
    batch_time = F.col("_batch_time")
    value_aggs = (
        F.min(name).alias(name) for name in stream_df.columns if name not in keys
    )
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"), *value_aggs)
        .where(F.col("_is_new"))
        .select(stream_df.columns)
    )

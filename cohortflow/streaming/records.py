"""Streaming jobs over incoming custody records.

Records can arrive years late, so no watermark is used. The state is one count per offence and
month, or per offence and duration, and does not grow with the number of records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.cleaning import (
    clean_stays,
    get_dropped_records,
    select_stay_columns,
)
from cohortflow.operators.life_tables import duration_histogram, release_hazard
from cohortflow.operators.outflows import outflows_plain
from cohortflow.session import run_concurrently
from cohortflow.streaming.batches import start_foreach_batch, get_output_table


def stream_clean_stays(
    records: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid records to ``stays``, and raw rejected ones with a reason to ``quarantine``.

    Each version of either table holds the rows of one batch.
    """
    spark = records.sparkSession
    stays_table = get_output_table(spark, destination, "stays")
    quarantine_table = get_output_table(spark, destination, "quarantine")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: stays_table.write(
                select_stay_columns(clean_stays(batch_df)), batch_id
            ),
            lambda: quarantine_table.write(get_dropped_records(batch_df), batch_id),
        )

    return start_foreach_batch(records, "append", append_batch, destination, interval)


def read_cleaning_outcomes(spark: SparkSession, destination: str) -> DataFrame:
    """Count :func:`stream_clean_stays` output by year and outcome (``stay`` or the drop reason)."""
    stays_table = get_output_table(spark, destination, "stays")
    quarantine_table = get_output_table(spark, destination, "quarantine")
    committed_versions = sorted(
        set(stays_table.versions()) & set(quarantine_table.versions())
    )
    valid_df = stays_table.read(committed_versions).select(
        "source_year", F.lit("stay").alias("outcome")
    )
    dropped_df = quarantine_table.read(committed_versions).select(
        "source_year", F.col("reason").alias("outcome")
    )
    grouped_outcomes = valid_df.unionByName(dropped_df).groupBy(
        "source_year", "outcome"
    )
    return grouped_outcomes.agg(F.count("*").alias("records"))


def stream_outflows(
    records: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``outflows``, the plain monthly admissions, by upserting the changed counts."""
    table = get_output_table(records.sparkSession, destination, "outflows")
    counts_df = outflows_plain(clean_stays(records))
    key_columns = [name for name in counts_df.columns if name != "total_population"]

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the max of the stored and incoming values is the latest.
        combined_df = table.latest(before=batch_id, like=batch_df).unionByName(batch_df)
        latest_df = combined_df.groupBy(*key_columns).agg(
            F.max("total_population").alias("total_population")
        )
        table.write(latest_df.select(counts_df.columns), batch_id)

    return start_foreach_batch(
        counts_df, "update", upsert_counts, destination, interval
    )


def stream_release_hazard(
    records: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Recompute ``release_hazard`` in full after each batch from exit counts in streaming state."""
    table = get_output_table(records.sparkSession, destination, "release_hazard")

    def write_hazard(histogram_df: DataFrame, batch_id: int) -> None:
        table.write(release_hazard(histogram_df), batch_id)

    histogram_df = duration_histogram(clean_stays(records))
    return start_foreach_batch(
        histogram_df, "complete", write_hazard, destination, interval
    )

"""Table maintenance queries: applying the change feed and processing earlier runs' snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.conventions import MODEL_START_STEP
from cohortflow.jobs import backfill, record_store, refresh, saved_exports
from cohortflow.operators import snapshots, updates
from cohortflow.session import new_scratch_path
from cohortflow.sources.tables import (
    read_records,
    read_table,
    read_updates,
    write_new_tables,
)


def merge_record_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes from the change feed into the stored records."""
    records = read_records(spark, data_dir)
    feed = read_updates(spark, data_dir)
    return record_store.merge_record_updates(
        records, feed, new_scratch_path(spark, "records")
    )


def refresh_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored monthly admissions from the change feed and return old and new counts."""
    records = read_records(spark, data_dir)
    feed = read_updates(spark, data_dir)
    return refresh.refresh_admissions(
        records, feed, new_scratch_path(spark, "admissions")
    )


def backfill_population_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly populations since the snapshot, with revised and point-in-time counts."""
    records = read_records(spark, data_dir)
    feed = read_updates(spark, data_dir)
    return backfill.backfill_population_snapshots(
        records, feed, new_scratch_path(spark, "months")
    )


def custody_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each record's custody status history with validity periods (SCD Type 2)."""
    history = updates.custody_status_history(read_updates(spark, data_dir))
    return write_new_tables(new_scratch_path(spark, "history"), history=history)[
        "history"
    ]


def restamp_population(
    spark: SparkSession, data_dir: str, time_step: int = MODEL_START_STEP
) -> DataFrame:
    """Write a copy of the saved snapshots relabelled with ``time_step`` (default: model start)."""
    saved_snapshots = read_table(spark, data_dir, "saved_populations")
    return saved_exports.restamp_snapshots(
        saved_snapshots, new_scratch_path(spark, "restamped"), time_step
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly population series per offence by forward-filling the saved counts."""
    return snapshots.monthly_population_series(
        read_table(spark, data_dir, "saved_populations")
    )


def compare_population_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between consecutive saved population snapshots."""
    return snapshots.compare_population_exports(
        read_table(spark, data_dir, "saved_populations")
    )

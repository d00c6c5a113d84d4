"""Jobs that reprocess earlier exports into a new location, leaving the originals unchanged."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.conventions import MODEL_START_STEP
from cohortflow.operators.outflows import reshape_saved_admissions
from cohortflow.operators.snapshots import restamp_population
from cohortflow.sources.csv_files import csv_writer, read_csv
from cohortflow.sources.saved_files import read_saved_admissions
from cohortflow.sources.tables import write_new_tables


def rewrite_saved_admissions(
    spark: SparkSession, input_folder: str, prefix: str, destination: str
) -> DataFrame:
    """Convert each ``<prefix><stamp>.csv`` to the outflows schema and return the written rows.

    Each export is written as CSV to the partition ``<destination>/export_id=<stamp>``. The
    destination must not already exist.
    """
    outflows = reshape_saved_admissions(
        read_saved_admissions(spark, input_folder, prefix)
    )
    csv_writer(outflows).partitionBy("export_id").csv(destination)
    return (
        read_csv(spark, destination, outflows.schema)
        .select(outflows.columns)
        .fillna("")
    )


def restamp_snapshots(
    snapshots: DataFrame, destination: str, time_step: int = MODEL_START_STEP
) -> DataFrame:
    """Write the snapshots with a new ``time_step`` to the ``populations`` table and return it."""
    restamped = restamp_population(snapshots, time_step)
    return write_new_tables(destination, populations=restamped)["populations"]

"""Incremental refresh of the stored monthly admission counts from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.cleaning import clean_stays
from cohortflow.operators.outflows import count_monthly_admissions
from cohortflow.operators.updates import compute_admission_deltas
from cohortflow.session import materialize
from cohortflow.sources.versions import VersionedTable

ADMISSION_KEY_COLUMNS = ["time_step", "crime_type"]


def refresh_admissions(
    records: DataFrame, updates: DataFrame, destination: str
) -> DataFrame:
    """Refresh ``<destination>/admissions`` and return the counts that were revised.

    The first run stores the month and offence of each original stay, and their counts as version
    0. Later runs do not read ``records`` again. ``updates`` must be the full change feed since
    then. Revised counts are upserted, and those that fall to zero deleted, in a single new version;
    no version is written if nothing changed. The result compares the original and refreshed counts.
    """
    spark = records.sparkSession
    admissions_table = VersionedTable(spark, f"{destination}/admissions")
    stays_table = VersionedTable(spark, f"{destination}/counted_stays")
    stays = clean_stays(records).select("record_id", *ADMISSION_KEY_COLUMNS)
    if not stays_table.versions():
        stays_table.write(stays, 0)
    stays = stays_table.read([0], like=stays)
    initial_counts = count_monthly_admissions(stays)
    if 0 not in admissions_table.versions():
        admissions_table.write(initial_counts, 0)

    deltas = compute_admission_deltas(stays, updates)
    baseline_counts = admissions_table.read([0], like=initial_counts).toDF(
        *ADMISSION_KEY_COLUMNS, "stays_before"
    )
    stored_counts = admissions_table.latest(like=initial_counts).toDF(
        *ADMISSION_KEY_COLUMNS, "stored"
    )
    count_columns = ("stays_before", "stored", "change")
    merged_counts = materialize(
        baseline_counts.unionByName(stored_counts, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*ADMISSION_KEY_COLUMNS)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("stays_after", F.col("stays_before") + F.col("change"))
    )

    stays_after = F.col("stays_after")
    if not merged_counts.where(stays_after != F.col("stored")).isEmpty():
        admissions_table.append(
            merged_counts.where(stays_after > 0).select(
                *ADMISSION_KEY_COLUMNS, stays_after.alias("admissions")
            )
        )
    return merged_counts.where(F.col("change") != 0).select(
        *ADMISSION_KEY_COLUMNS, "stays_before", stays_after
    )

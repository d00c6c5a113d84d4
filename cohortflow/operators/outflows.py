"""Build the model's outflows table: monthly admissions from pre-trial to prison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import PRE_TRIAL, PRISON, RETURN_RATE
from cohortflow.functions.dates import month_label, month_start
from cohortflow.functions.text import ColumnOrName, as_column

# Column order of a saved outflows file.
SAVED_OUTFLOW_COLUMNS = (
    "compartment",
    "outflow_to",
    "total_population",
    "time_step",
    "crime_type",
)


def count_monthly_admissions(stays: DataFrame) -> DataFrame:
    """Count ``admissions`` per month and offence, omitting combinations with no stays."""
    return stays.groupBy("time_step", "crime_type").agg(
        F.count("*").alias("admissions")
    )


def step_bounds(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the first and last month across all offences, plus ``extra_aggs``."""
    return counts.agg(
        F.min("time_step").alias("first_step"),
        F.max("time_step").alias("last_step"),
        *extra_aggs
    )


def _find_missing_months(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Find gaps in the month range. ``collect_set`` is safe as it holds one entry per month."""
    bounds = step_bounds(
        counts, F.collect_set("time_step").alias("occupied"), *extra_aggs
    )
    missing_months = F.array_except(F.sequence("first_step", "last_step"), "occupied")
    return bounds.withColumn("time_step", F.explode(missing_months))


def missing_steps(counts: DataFrame) -> DataFrame:
    """Return months between the first and last ``time_step`` with no admissions for any offence."""
    label = month_label(month_start("time_step")).alias("month_label")
    return _find_missing_months(counts).select(
        "time_step", label, "first_step", "last_step"
    )


def fill_missing_steps(counts: DataFrame) -> DataFrame:
    """Append one zero-count row for each month with no admissions for any offence.

    The model only needs every month to appear, so this does not build a month-by-offence grid.
    All added rows use the same placeholder key: the maximum ``crime_type`` in the last month.
    """
    # Referencing the count here lets both union branches reuse one shuffle, avoiding a second scan.
    nonzero_counts = counts.where(F.col("admissions") > 0)
    months = nonzero_counts.groupBy("time_step").agg(
        F.max("crime_type").alias("crime_type")
    )
    gaps = _find_missing_months(
        months, F.max_by("crime_type", "time_step").alias("crime_type")
    )
    return nonzero_counts.unionByName(
        gaps.select("time_step", "crime_type", F.lit(0).alias("admissions"))
    )


def as_outflows(counts: DataFrame) -> DataFrame:
    """Convert monthly admissions to the model's schema, as edges from pre-trial to prison."""
    return counts.withColumnRenamed("admissions", "total_population").withColumns(
        {"compartment": F.lit(PRE_TRIAL), "outflow_to": F.lit(PRISON)}
    )


def discount_returns(admissions: ColumnOrName, rate: float = RETURN_RATE) -> Column:
    """Discount admissions by the return rate, since the model adds returns back itself."""
    return as_column(admissions) * (1.0 - rate)


def build_outflows(counts: DataFrame, rate: float = RETURN_RATE) -> DataFrame:
    """Build the outflows table from admission counts per month and offence."""
    filled = fill_missing_steps(counts)
    return as_outflows(
        filled.withColumn("admissions", discount_returns("admissions", rate))
    )


def outflows(stays: DataFrame, rate: float = RETURN_RATE) -> DataFrame:
    """Return monthly admissions per offence, with missing months filled and returns discounted."""
    return build_outflows(count_monthly_admissions(stays), rate)


def outflows_plain(stays: DataFrame) -> DataFrame:
    """Return monthly admissions per offence in the saved schema, without filling or discounting."""
    return as_outflows(count_monthly_admissions(stays)).select(*SAVED_OUTFLOW_COLUMNS)


def reshape_saved_admissions(saved_admissions: DataFrame) -> DataFrame:
    """Convert saved ``(export_id, mo_no, crime, mo_bin)`` rows to the saved outflows schema."""
    column_mapping = {
        "mo_no": "time_step",
        "crime": "crime_type",
        "mo_bin": "admissions",
    }
    return as_outflows(saved_admissions.withColumnsRenamed(column_mapping)).select(
        "export_id", *SAVED_OUTFLOW_COLUMNS
    )

"""Custody and supervision populations: the model's snapshot, monthly history and projections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import PRISON, SNAPSHOT_DAY, SNAPSHOT_STEP
from cohortflow.functions.dates import age_on, month_index, parse_date
from cohortflow.functions.lengths import stay_days
from cohortflow.functions.text import or_blank
from cohortflow.operators.cleaning import (
    drop_reason,
    filter_in_custody,
    add_derived_columns,
    is_in_custody,
)
from cohortflow.operators.series import count_spans, reverse_cumulative_window
from cohortflow.operators.shaping import with_pushdown_barrier


def custody_counts(stays: DataFrame) -> DataFrame:
    """Count the ``population`` in custody per offence, omitting offences with a zero count."""
    return (
        filter_in_custody(stays)
        .groupBy("crime_type")
        .agg(F.count("*").alias("population"))
    )


def as_population(counts: DataFrame, time_step: int = SNAPSHOT_STEP) -> DataFrame:
    """Convert custody counts to the model's schema. ``time_step`` is a label, not a date filter."""
    return counts.select(
        F.lit(PRISON).alias("compartment"),
        F.col("population").alias("total_population"),
        F.lit(time_step).alias("time_step"),
        "crime_type",
    )


def total_population(stays: DataFrame, time_step: int = SNAPSHOT_STEP) -> DataFrame:
    """Count people in custody per offence. Only valid stays count, so re-entrants are excluded."""
    return as_population(custody_counts(stays), time_step)


def reconcile_population(records: DataFrame) -> DataFrame:
    """Break down in-custody records per offence into those counted and those dropped, by reason."""
    reason = F.col("reason")
    return (
        add_derived_columns(filter_in_custody(records))
        .withColumn("reason", drop_reason())
        .groupBy("crime_type")
        .agg(
            F.count("*").alias("in_custody"),
            F.count_if(reason.isNull()).alias("counted"),
            F.count_if(reason == "no_receipt_date").alias("no_receipt_date"),
            F.count_if(reason == "reentry").alias("reentry"),
            F.count_if(reason == "no_offence").alias("no_offence"),
            F.count_if(reason.isin("no_end_date", "zero_stay", "negative_stay")).alias(
                "no_length"
            ),
        )
    )


def monthly_stock_and_flow(
    stays: DataFrame, last_step: int = SNAPSHOT_STEP
) -> DataFrame:
    """Count admissions, releases and month-end population per offence, from its first month."""
    spans = stays.withColumns(
        {"span_start": F.col("time_step"), "span_end": month_index("end_date")}
    )
    return count_spans(spans, ["crime_type"], "time_step", last_step).select(
        "crime_type",
        "time_step",
        F.col("starts").alias("admissions"),
        F.col("ends").alias("releases"),
        F.col("still_open").alias("population"),
    )


def scheduled_releases(
    stays: DataFrame, snapshot_step: int = SNAPSHOT_STEP
) -> DataFrame:
    """Count scheduled releases and the remaining custody population per offence and month.

    People whose end date has passed are ``overdue`` and assigned to the month after the snapshot.
    """
    end_step = month_index("end_date")
    monthly_releases = (
        filter_in_custody(stays)
        .groupBy(
            "crime_type",
            F.greatest(end_step, F.lit(snapshot_step + 1)).alias("time_step"),
        )
        .agg(
            F.count("*").alias("releases"),
            F.count_if(end_step <= snapshot_step).alias("overdue"),
        )
    )
    pending_releases = F.sum("releases").over(
        reverse_cumulative_window(["crime_type"], "time_step")
    )
    return monthly_releases.withColumn(
        "remaining", pending_releases - F.col("releases")
    )


def population_by_age_and_time_served(
    stays: DataFrame, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count people in custody on ``as_of`` by class, sex, age band and years served.

    Age bands are ten years wide, with -1 for an unknown age.
    """
    in_custody = (
        filter_in_custody(stays)
        .where(F.col("admitted") <= as_of)
        .withColumn("born", parse_date("dob"))
    )
    age_band = F.coalesce(F.floor(age_on("born", as_of) / 10) * 10, F.lit(-1))
    years_served = F.floor(stay_days("admitted", F.lit(as_of)) / 365)
    return in_custody.groupBy(
        "crime_class",
        or_blank("sex").alias("sex"),
        age_band.cast("int").alias("age_band"),
        years_served.cast("int").alias("years_served"),
    ).agg(F.count("*").alias("population"))


def supervision_caseload(
    records: DataFrame, last_step: int = SNAPSHOT_STEP
) -> DataFrame:
    """Count released people under supervision per county at each month end, from month 1.

    Supervision runs from release to the parole board discharge date or, if there is none, to the
    later of the parole and post-release supervision expiry dates.
    """
    expiry = F.greatest(
        parse_date("max_expiration_date_parole"),
        parse_date("post_release_max_expiration"),
    )
    periods = records.where(~is_in_custody()).select(
        or_blank("county").alias("county"),
        parse_date("latest_release_date").alias("begins"),
        F.coalesce(parse_date("parole_board_discharge_date"), expiry).alias("expires"),
    )
    # Clamp start dates before month 1 to month 0, which is counted but excluded from the output.
    spans = (
        with_pushdown_barrier(periods, "begins", "expires")
        .where(F.col("begins").isNotNull())
        .withColumn("span_start", F.greatest(month_index("begins"), F.lit(0)))
        .withColumn("span_end", month_index("expires"))
        .where(F.col("span_start") < F.col("span_end"))
    )
    monthly_counts = count_spans(spans, ["county"], "time_step", last_step)
    return monthly_counts.where(
        (F.col("time_step") > 0) & (F.col("still_open") > 0)
    ).select(
        "county",
        "time_step",
        F.col("still_open").alias("caseload"),
        F.col("starts").alias("new_cases"),
    )

"""Clean raw records into stays. Every step is row-wise, so it also supports streaming.

A *stay* is a record of a first admission, with a known offence, that ends after it begins.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import IN_CUSTODY, NO_OFFENCE
from cohortflow.functions.dates import month_index, month_label, parse_date
from cohortflow.functions.lengths import (
    cap_duration,
    end_date,
    projected_release,
    stay_days,
    stay_months,
)
from cohortflow.functions.offences import most_serious_offence, build_offence_key
from cohortflow.operators.shaping import with_pushdown_barrier
from cohortflow.schemas import REQUIRED_COLUMNS, STAYS_SCHEMA


def essential_columns(records: DataFrame) -> DataFrame:
    """Select the columns required by the model tables, excluding personal details."""
    return records.select("record_id", "source_year", *REQUIRED_COLUMNS)


@cache
def _admission_expressions() -> tuple[Column, Column, dict[str, Column]]:
    raw_dates_match = F.col("date_received_current") == F.col("date_received_original")
    description, felony_class = most_serious_offence()
    return (
        parse_date("date_received_original"),
        F.when(raw_dates_match, F.col("admitted")).otherwise(
            parse_date("date_received_current")
        ),
        {
            "time_step": month_index("admitted"),
            "crime_class": felony_class,
            "crime_type": build_offence_key(description, felony_class),
        },
    )


@cache
def _release_expressions() -> tuple[Column, Column, dict[str, Column]]:
    los_days = stay_days("admitted", "end_date")
    return (
        parse_date("latest_release_date"),
        end_date("released_on", projected_release()),
        {"los_days": los_days, "los_months": stay_months(los_days)},
    )


def add_admission_columns(records: DataFrame) -> DataFrame:
    """Add the derived admission columns without reading any release dates.

    ``admitted`` and ``last_received`` are the first and latest receipt dates, and ``time_step`` is
    the month of the first. ``crime_class`` and ``crime_type`` come from the most serious charge.
    """
    admitted, last_received, derived_columns = _admission_expressions()
    with_dates_df = records.withColumn("admitted", admitted).withColumn(
        "last_received", last_received
    )
    return with_pushdown_barrier(
        with_dates_df, "admitted", "last_received"
    ).withColumns(derived_columns)


def add_derived_columns(records: DataFrame) -> DataFrame:
    """Add all derived columns, keeping every row and every raw column.

    Extends :func:`add_admission_columns` with ``released_on`` (actual release), ``end_date``
    (actual, else projected), and the length of stay in ``los_days`` and ``los_months``.
    """
    released_on, stay_end, derived_columns = _release_expressions()
    with_release_df = add_admission_columns(records).withColumn(
        "released_on", released_on
    )
    with_end_date_df = with_release_df.withColumn("end_date", stay_end)
    return with_pushdown_barrier(
        with_end_date_df, "released_on", "end_date"
    ).withColumns(derived_columns)


def is_first_admission() -> Column:
    """Return whether both receipt dates are valid and equal. Null dates never match."""
    return F.col("admitted") == F.col("last_received")


def has_known_offence() -> Column:
    """Return whether ``crime1`` differs from the no-offence sentinel; blank values pass."""
    return ~F.col("crime1").eqNullSafe(NO_OFFENCE)


def has_positive_length() -> Column:
    """Return whether the length of stay is at least one day."""
    return F.col("los_days") > 0


def is_valid_stay() -> Column:
    """Return whether a record passes every cleaning rule. Requires the derived columns."""
    return is_first_admission() & has_known_offence() & has_positive_length()


def is_in_custody() -> Column:
    """Return whether the status is exactly ``IN CUSTODY``. Never null."""
    return F.col("custody_status").eqNullSafe(IN_CUSTODY)


def first_admissions(parsed_df: DataFrame) -> DataFrame:
    """Drop re-entries and records with an unparseable receipt date."""
    return parsed_df.where(is_first_admission())


def filter_known_offence(records: DataFrame) -> DataFrame:
    """Drop records marked as having no offence on file."""
    return records.where(has_known_offence())


def positive_stays(parsed_df: DataFrame) -> DataFrame:
    """Drop records with no end date, or that end on or before their admission date."""
    return parsed_df.where(has_positive_length())


def filter_in_custody(records: DataFrame) -> DataFrame:
    """Keep the records of people currently in custody."""
    return records.where(is_in_custody())


def clean_stays(records: DataFrame) -> DataFrame:
    """Return valid stays, including duplicates, with all columns of :func:`add_derived_columns`."""
    return positive_stays(
        first_admissions(add_derived_columns(filter_known_offence(records)))
    )


def select_stay_columns(stays: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any ``leading_columns``, then the stay schema used for storage and reporting."""
    return stays.select(*leading_columns, *STAYS_SCHEMA.names).fillna(
        "", ["record_id", "custody_status"]
    )


def drop_reason() -> Column:
    """Return the first failed cleaning rule, or null for a stay. Requires the derived columns."""
    return (
        F.when(
            F.col("admitted").isNull() | F.col("last_received").isNull(),
            "no_receipt_date",
        )
        .when(~is_first_admission(), "reentry")
        .when(~has_known_offence(), "no_offence")
        .when(F.col("end_date").isNull(), "no_end_date")
        .when(F.col("los_days") == 0, "zero_stay")
        .when(F.col("los_days") < 0, "negative_stay")
    )


def get_dropped_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail cleaning, each with its ``reason``."""
    with_reason_df = add_derived_columns(records).select(
        *records.columns, drop_reason().alias("reason")
    )
    return with_reason_df.where(F.col("reason").isNotNull())


def funnel_aggregates() -> list[Column]:
    """Return row count aggregates for each cleaning step. Requires the derived columns."""
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(is_first_admission()).alias("first_admissions"),
        F.count_if(is_first_admission() & has_known_offence()).alias("known_offence"),
        F.count_if(is_valid_stay()).alias("stays"),
    ]


def cleaning_funnel(records: DataFrame) -> DataFrame:
    """Return one row with the number of records remaining after each cleaning step."""
    return add_derived_columns(records).agg(*funnel_aggregates())


def offence_cohort(stays: DataFrame, offence_key: str) -> DataFrame:
    """Return stays whose ``crime_type`` equals ``offence_key``, with month and capped duration."""
    return stays.where(F.col("crime_type") == offence_key).select(
        "record_id",
        "admitted",
        "time_step",
        month_label("admitted").alias("month_label"),
        cap_duration().alias("duration"),
    )

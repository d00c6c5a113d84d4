"""Intermediate tables between the raw records and the model tables, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_DAYS, MODEL_START_STEP, RETURN_RATE
from cohortflow.functions import dates, lengths
from cohortflow.functions import offences as slots
from cohortflow.operators import (
    cleaning,
    life_tables,
    offences,
    outflows,
    population,
    transitions,
)
from cohortflow.schemas import DATE_COLUMNS
from cohortflow.session import materialize, new_scratch_path
from cohortflow.sources import csv_files
from cohortflow.sources.tables import read_records, read_stays

RECORD_KEY = ("record_id", "source_year")


def essential_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records without personal details or unused date columns."""
    return cleaning.essential_columns(read_records(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date columns, returning null for invalid dates."""
    date_cols = (dates.parse_date(name).alias(name) for name in DATE_COLUMNS)
    return read_records(spark, data_dir).select(*RECORD_KEY, *date_cols)


def first_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that are not re-entries, with their admission date."""
    records = cleaning.add_admission_columns(read_records(spark, data_dir))
    return cleaning.first_admissions(records).select(*RECORD_KEY, "admitted")


def known_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a known offence, along with their first charge."""
    return cleaning.filter_known_offence(read_records(spark, data_dir)).select(
        *RECORD_KEY, "crime1", "class1"
    )


def fallback_on_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw conditional release date, falling back to the earliest release if NONE."""
    projected_text = lengths.fallback_on_token(
        "conditional_release_date", "earliest_release_date"
    )
    return read_records(spark, data_dir).select(
        *RECORD_KEY, projected_text.alias("projected_text")
    )


def replace_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw projected release date, replacing LIFE with a far-future sentinel date."""
    projected_text = lengths.replace_token("projected_text")
    return fallback_on_token(spark, data_dir).withColumn(
        "projected_text", projected_text
    )


def end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and projected release dates with the derived end date and length of stay."""
    return cleaning.add_derived_columns(read_records(spark, data_dir)).select(
        *RECORD_KEY,
        "released_on",
        lengths.projected_release().alias("projected"),
        "end_date",
        "los_days",
        "los_months",
        lengths.cap_duration().alias("duration"),
    )


def stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by days from admission to end date, including invalid lengths."""
    los_days = lengths.stay_days("admitted", "end_date").alias("los_days")
    records = cleaning.add_derived_columns(read_records(spark, data_dir))
    return records.groupBy(los_days).agg(F.count("*").alias("records"))


def stay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by uncapped length in months, with the min and max length in days."""
    los_months = lengths.stay_months("los_days").alias("los_months")
    day_bounds = F.min("los_days").alias("min_days"), F.max("los_days").alias(
        "max_days"
    )
    return (
        read_stays(spark, data_dir)
        .groupBy(los_months)
        .agg(F.count("*").alias("stays"), *day_bounds)
    )


def cap_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's length in days and months, before and after the 30-year cap."""
    return read_stays(spark, data_dir).select(
        *RECORD_KEY,
        "los_days",
        lengths.cap_duration("los_days", CAP_DAYS).alias("capped_days"),
        "los_months",
        lengths.cap_duration().alias("capped_months"),
    )


def positive_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a positive length of stay, including re-entries."""
    records = cleaning.add_derived_columns(read_records(spark, data_dir))
    return cleaning.positive_stays(records).select(*RECORD_KEY, "los_days")


def most_serious_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's most serious charge and its offence key."""
    description, felony_class = slots.most_serious_offence()
    return read_records(spark, data_dir).select(
        *RECORD_KEY,
        description.alias("crime"),
        felony_class.alias("crime_class"),
        slots.build_offence_key(description, felony_class).alias("crime_type"),
    )


def offence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offence keys for all four charge slots of each record."""
    key_cols = (
        slots.build_offence_key(crime_col, class_col).alias(crime_col)
        for crime_col, class_col in slots.CHARGE_SLOTS
    )
    return read_records(spark, data_dir).select(*RECORD_KEY, *key_cols)


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's admission date and its month index."""
    time_step = dates.month_index("admitted").alias("time_step")
    return read_stays(spark, data_dir).select(*RECORD_KEY, "admitted", time_step)


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions across all offences by month index, and add the month label."""
    monthly_counts = (
        read_stays(spark, data_dir)
        .groupBy("time_step")
        .agg(F.count("*").alias("admissions"))
    )
    return monthly_counts.withColumn(
        "month_label", dates.month_label(dates.month_start("time_step"))
    )


def in_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays of people currently in custody, which make up the total population."""
    return cleaning.select_stay_columns(
        cleaning.filter_in_custody(read_stays(spark, data_dir))
    )


def custody_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people currently in custody per offence."""
    return population.custody_counts(read_stays(spark, data_dir))


def as_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert current custody counts to the model schema, labelled with the model's start month."""
    return population.as_population(custody_counts(spark, data_dir), MODEL_START_STEP)


def distinct_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct offence keys in the stays."""
    return offences.distinct_offences(read_stays(spark, data_dir))


def offence_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per offence."""
    return offences.offence_frequency(read_stays(spark, data_dir))


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per month and offence."""
    return outflows.count_monthly_admissions(read_stays(spark, data_dir))


def step_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last months with an admission."""
    return outflows.step_bounds(read_stays(spark, data_dir))


def fill_missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions per month and offence, adding one zero-count row per missing month."""
    return outflows.fill_missing_steps(monthly_admissions(spark, data_dir))


def as_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gap-filled admissions to the model schema, keeping the undiscounted counts."""
    return outflows.as_outflows(fill_missing_steps(spark, data_dir))


def discount_returns(
    spark: SparkSession, data_dir: str, rate: float = RETURN_RATE
) -> DataFrame:
    """Return admissions per month and offence, before and after discounting returns to prison."""
    discounted = outflows.discount_returns("admissions", rate)
    return monthly_admissions(spark, data_dir).withColumn("discounted", discounted)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits per offence and capped month of stay."""
    return life_tables.duration_histogram(read_stays(spark, data_dir))


def cumulative_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exits per offence and month of stay, with their running total."""
    return life_tables.with_cumulative_exits(duration_histogram(spark, data_dir))


def at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exits per offence and month of stay, with the at-risk count for that month."""
    return life_tables.at_risk(duration_histogram(spark, data_dir))


def order_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily release hazard rates across all years, most frequent offence first."""
    return life_tables.order_by_frequency(
        life_tables.daily_hazard(read_stays(spark, data_dir))
    )


def as_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's prison-to-release transitions."""
    hazard = life_tables.release_hazard(duration_histogram(spark, data_dir))
    return transitions.as_transitions(hazard)


def schedule_per_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's post-release transitions, applying a fixed return rate to each offence."""
    return transitions.schedule_per_offence(distinct_offences(spark, data_dir))


def return_schedule(
    spark: SparkSession, data_dir: str, rate: float = RETURN_RATE
) -> DataFrame:
    """Compute expected returns per month and offence from the fixed schedule and actual releases."""
    schedule = transitions.build_return_schedule(rate)
    return transitions.compute_expected_returns(read_stays(spark, data_dir), schedule)


def absorbing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's post-release transitions with release as an absorbing state."""
    return transitions.absorbing_rows(distinct_offences(spark, data_dir))


def append_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the release transitions with each of the two post-release schedules by column name."""
    release_transitions = materialize(as_transitions(spark, data_dir))
    offence_keys = release_transitions.select("crime_type").distinct()
    compartment_cols = ("compartment", "outflow_to")
    schedules = {
        "returns": transitions.schedule_per_offence(offence_keys).select(
            *compartment_cols, "compartment_duration", "total_population", "crime_type"
        ),
        "absorbing": transitions.absorbing_rows(offence_keys).select(
            "crime_type", *compartment_cols, "total_population", "compartment_duration"
        ),
    }
    returns, absorbing = (
        transitions.append_transitions(release_transitions, schedule).select(
            F.lit(name).alias("schedule"), "*"
        )
        for name, schedule in schedules.items()
    )
    return returns.unionByName(absorbing)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stays to CSV under a fixed name and read them back."""
    stays = cleaning.select_stay_columns(read_stays(spark, data_dir))
    path = csv_files.write_csv(stays, new_scratch_path(spark, "export"), "stays")
    return csv_files.read_csv(spark, path, stays.schema).fillna("")


def write_csv_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the discounted outflows to a timestamped CSV and read them back."""
    outflows_df = outflows.outflows(read_stays(spark, data_dir))
    paths = csv_files.write_timestamped_csv(
        {"outflows": outflows_df}, new_scratch_path(spark, "export")
    )
    return csv_files.read_csv(spark, paths["outflows"], outflows_df.schema)

"""Queries for the cleaned stays and the population model's three input tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.conventions import CAP_MONTHS, RETURN_RATE, SNAPSHOT_STEP
from cohortflow.operators import (
    cleaning,
    model_checks,
    model_tables,
    numbering,
    population,
    scenarios,
    updates,
)
from cohortflow.operators import outflows as outflow_steps
from cohortflow.operators import transitions as transition_steps
from cohortflow.session import materialize
from cohortflow.sources.tables import (
    read_minimums,
    read_records,
    read_stays,
    read_updates,
)


def clean_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid first admissions with their length of stay and most serious offence."""
    return cleaning.select_stay_columns(read_stays(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning step."""
    return cleaning.cleaning_funnel(read_records(spark, data_dir))


def outflows(
    spark: SparkSession, data_dir: str, rate: float = RETURN_RATE
) -> DataFrame:
    """Return monthly admissions per offence, gap-filled and discounted for returns to prison."""
    return outflow_steps.outflows(read_stays(spark, data_dir), rate)


def outflows_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admissions per offence without gap filling or discounting."""
    return outflow_steps.outflows_plain(read_stays(spark, data_dir))


def transitions(
    spark: SparkSession, data_dir: str, rate: float = RETURN_RATE, cap: int = CAP_MONTHS
) -> DataFrame:
    """Compute release probabilities by offence and month of stay, plus the return schedule."""
    schedule = transition_steps.build_return_schedule(rate)
    return transition_steps.transitions(read_stays(spark, data_dir), cap, schedule)


def transitions_absorbing(
    spark: SparkSession, data_dir: str, cap: int = CAP_MONTHS
) -> DataFrame:
    """Compute release probabilities by offence and month of stay; release is an absorbing state."""
    return transition_steps.transitions_absorbing(read_stays(spark, data_dir), cap)


def transitions_observed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transitions using each class's observed returns instead of the fixed schedule."""
    return scenarios.transitions_observed_returns(read_records(spark, data_dir))


def transitions_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transitions from actual releases only, treating unreleased stays as censored."""
    return scenarios.transitions_censored(read_stays(spark, data_dir))


def transitions_without_minimums(
    spark: SparkSession,
    data_dir: str,
    reduction: float = scenarios.DEFAULT_STAY_REDUCTION,
) -> DataFrame:
    """Build transitions with stays sentenced at exactly the minimum shortened (default 25%)."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return scenarios.transitions_without_minimums(stays, lookup, reduction)


def total_population(
    spark: SparkSession, data_dir: str, time_step: int = SNAPSHOT_STEP
) -> DataFrame:
    """Return the custody population per offence at the snapshot month."""
    return population.total_population(read_stays(spark, data_dir), time_step)


def number_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row number to unadjusted admission counts, ordered by month and offence."""
    counts = outflows_plain(spark, data_dir).select(
        "time_step", "crime_type", "total_population"
    )
    return numbering.number_by_key(counts, ["time_step", "crime_type"])


def _build_model_tables(records: DataFrame) -> model_tables.ModelTables:
    return model_tables.build_model_inputs(model_tables.compute_base_counts(records))


def steady_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether recent admissions times mean stay approximates the custody population."""
    return model_checks.steady_state_check(
        _build_model_tables(read_records(spark, data_dir))
    )


def check_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three model input tables and flag curves based on too little data."""
    return model_checks.check_model_tables(
        _build_model_tables(read_records(spark, data_dir))
    )


def model_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean stay, admissions and population per offence before and after the change feed."""
    records = cleaning.essential_columns(read_records(spark, data_dir))
    feed = read_updates(spark, data_dir).select(
        "update_id", "op", "changed_at", *records.columns
    )
    merged = updates.apply_updates(
        records, materialize(updates.get_latest_updates(feed))
    )
    steady_states = (
        model_checks.steady_state_check(_build_model_tables(df))
        for df in (records, merged)
    )
    return model_checks.compare_steady_states(*steady_states)

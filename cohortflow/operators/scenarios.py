"""Transitions tables for alternative scenarios, and bed savings from ending mandatory minimums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import (
    CAP_MONTHS,
    PRISON,
    RECENT_YEARS,
    RELEASE,
    get_time_steps,
)
from cohortflow.functions.lengths import (
    TERM_DAYS_PER_YEAR,
    cap_duration,
    sentence_days,
    stay_months,
)
from cohortflow.functions.offences import extract_offence_class
from cohortflow.operators.cleaning import clean_stays
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.minimums import attach_minimums
from cohortflow.operators.people import observed_return_schedule
from cohortflow.operators.survival import censored_survival
from cohortflow.operators.transitions import (
    append_transitions,
    as_transitions,
    schedule_per_offence,
    transitions,
)
from cohortflow.session import materialize

# Assumed fractional reduction in length of stay when a binding minimum is removed.
DEFAULT_STAY_REDUCTION = 0.25


def is_minimum_binding() -> Column:
    """Return whether a mandatory minimum applies and the minimum sentence equals it exactly."""
    mandatory_days = F.col("mm") * TERM_DAYS_PER_YEAR
    return (mandatory_days > 0) & (sentence_days("min_sentence") == mandatory_days)


def _shortened_months(reduction: float) -> Column:
    if not 0 <= reduction < 1:
        raise ValueError(
            f"the reduction must be at least 0 and below 1, not {reduction}"
        )
    return stay_months(F.col("los_days") * (1.0 - reduction))


def transitions_without_minimums(
    stays: DataFrame, minimums: DataFrame, reduction: float = DEFAULT_STAY_REDUCTION
) -> DataFrame:
    """Build transitions after shortening stays with a binding minimum by ``reduction``."""
    adjusted_months = F.when(
        is_minimum_binding(), _shortened_months(reduction)
    ).otherwise(F.col("los_months"))
    return transitions(
        attach_minimums(stays, minimums).withColumn("los_months", adjusted_months)
    )


def beds_freed_without_minimums(
    stays: DataFrame,
    minimums: DataFrame,
    reduction: float = DEFAULT_STAY_REDUCTION,
    years: range = RECENT_YEARS,
) -> DataFrame:
    """Estimate the steady-state beds freed per offence by removing binding minimums.

    Assumes admissions continue at the rate seen in ``years``. By Little's law, the population
    decrease equals the capped months saved per month of admissions.
    """
    time_steps = get_time_steps(years)
    months_saved = cap_duration() - cap_duration(_shortened_months(reduction))
    return (
        attach_minimums(
            stays.where(F.col("time_step").between(time_steps[0], time_steps[-1])),
            minimums,
        )
        .where(is_minimum_binding())
        .groupBy("crime_type", "mm")
        .agg(
            F.count("*").alias("bound_stays"), F.sum(months_saved).alias("months_saved")
        )
        .withColumn("beds_freed", F.col("months_saved") / len(time_steps))
    )


def transitions_censored(stays: DataFrame, cap: int = CAP_MONTHS) -> DataFrame:
    """Build transitions from actual releases only, ignoring projected release dates.

    The model requires every hazard curve to end at 1. Curves that do not, because of censoring,
    get a terminal row at ``cap``. This overestimates length of stay for rare or new offences.
    """
    survival_df = censored_survival(stays)
    is_edge = (F.col("releases") > 0) & (F.col("duration") < cap)
    last_rows = survival_df.where(
        F.col("at_risk") == F.col("releases") + F.col("censored")
    )
    terminal_rows = last_rows.where(~is_edge | (F.col("censored") > 0)).withColumns(
        {"duration": F.lit(cap), "hazard": F.lit(1.0)}
    )
    release_edges = as_transitions(
        survival_df.where(is_edge).unionByName(terminal_rows)
    )
    return append_transitions(release_edges, schedule_per_offence(last_rows))


def transitions_observed_returns(
    records: DataFrame, min_releases: int = 100
) -> DataFrame:
    """Build transitions using each class's observed return rates instead of the fixed schedule.

    Classes with fewer than ``min_releases`` followed-up releases fall back to the fixed schedule.
    """
    observed_schedule = observed_return_schedule(records).where(
        F.col("releases") >= min_releases
    )
    baseline = transitions(clean_stays(records))
    edges = baseline.withColumn("crime_class", extract_offence_class("crime_type"))

    observed_share = F.when(F.col("outflow_to") != PRISON, F.col("share_none"))
    for months in (12, 24, 36):
        observed_share = observed_share.when(
            F.col("compartment_duration") == months, F.col(f"share_{months}")
        )
    edge_share = F.coalesce(
        F.when(F.col("compartment") == RELEASE, observed_share), "total_population"
    )
    return (
        skew_aware_join(edges, materialize(observed_schedule), ["crime_class"], "left")
        .withColumn("total_population", edge_share)
        .select(baseline.columns)
    )

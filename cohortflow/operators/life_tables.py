"""Life tables: the probability of release at each length of stay, given no earlier release.

A projected release counts as a release here, so a life sentence exits at the cap. For rates from
actual releases only, see :mod:`cohortflow.operators.survival`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_DAYS, CAP_MONTHS, RECENT_YEARS, get_time_steps
from cohortflow.functions.lengths import cap_duration
from cohortflow.functions.offences import build_offence_key
from cohortflow.operators.numbering import number_by_key
from cohortflow.operators.series import (
    count_spans,
    fill_step_gaps,
    reverse_cumulative_window,
    cumulative_window,
)

OFFENCE_KEY = ("crime_type",)


def duration_histogram(
    stays: DataFrame,
    length_column: str = "los_months",
    cap: int = CAP_MONTHS,
    by: Sequence[str] = OFFENCE_KEY,
) -> DataFrame:
    """Count ``exits`` by group and observed capped ``duration``: at most ``cap`` rows per group."""
    duration = cap_duration(length_column, cap).alias("duration")
    return stays.groupBy(*by, duration).agg(F.count("*").alias("exits"))


def with_cumulative_exits(
    histogram_df: DataFrame, by: Sequence[str] = OFFENCE_KEY
) -> DataFrame:
    """Add ``cumulative_exits``, the number of stays in the group of this duration or shorter."""
    return histogram_df.withColumn(
        "cumulative_exits", F.sum("exits").over(cumulative_window(by, "duration"))
    )


def at_risk(histogram_df: DataFrame, by: Sequence[str] = OFFENCE_KEY) -> DataFrame:
    """Add ``at_risk``, the number of stays in the group of this duration or longer."""
    return histogram_df.withColumn(
        "at_risk", F.sum("exits").over(reverse_cumulative_window(by, "duration"))
    )


def with_hazard(counts_df: DataFrame) -> DataFrame:
    """Add ``hazard``, the share of those at risk who exit."""
    return counts_df.withColumn("hazard", F.col("exits") / F.col("at_risk"))


def release_hazard(
    histogram_df: DataFrame, by: Sequence[str] = OFFENCE_KEY
) -> DataFrame:
    """Add ``at_risk`` and ``hazard``. The rate is conditional, so each group ends at exactly 1."""
    return with_hazard(at_risk(histogram_df, by))


def _frequency_order() -> list[Column]:
    return [F.desc("cohort_size"), F.asc("crime_type"), F.asc("duration")]


def _with_cohort_size(histogram_df: DataFrame) -> DataFrame:
    return histogram_df.withColumn(
        "cohort_size", F.sum("exits").over(Window.partitionBy(*OFFENCE_KEY))
    )


def order_by_frequency(histogram_df: DataFrame) -> DataFrame:
    """Sort for export by descending cohort size, then ascending offence key and duration."""
    return (
        _with_cohort_size(histogram_df).orderBy(*_frequency_order()).drop("cohort_size")
    )


def build_life_table(stays: DataFrame, cap: int = CAP_MONTHS) -> DataFrame:
    """Build the full monthly life table per offence, with each row's export ``position``."""
    life_table_df = _with_cohort_size(
        release_hazard(with_cumulative_exits(duration_histogram(stays, cap=cap)))
    )
    survival_prob = (F.col("at_risk") - F.col("exits")) / F.col("cohort_size")
    life_table_df = life_table_df.withColumn("still_inside", survival_prob)
    return number_by_key(life_table_df, _frequency_order(), "position").drop(
        "cohort_size"
    )


def daily_hazard(stays: DataFrame, cap: int = CAP_DAYS) -> DataFrame:
    """Compute the life table per offence by day of stay."""
    return release_hazard(duration_histogram(stays, "los_days", cap))


def remaining_stay(stays: DataFrame) -> DataFrame:
    """Compute the mean remaining length of stay per offence and completed ``years_served``."""
    year_of_exit = F.floor((cap_duration() - 1) / 12).cast("int").alias("years_served")
    exits_df = stays.groupBy(*OFFENCE_KEY, year_of_exit).agg(
        F.count("*").alias("exits"), F.sum(cap_duration()).alias("months")
    )
    remaining_window = reverse_cumulative_window(OFFENCE_KEY, "years_served")
    at_risk = F.sum("exits").over(remaining_window)
    remaining_months = (
        F.sum("months").over(remaining_window) - at_risk * F.col("years_served") * 12
    )
    return fill_step_gaps(exits_df, OFFENCE_KEY, "years_served", first=0).select(
        *OFFENCE_KEY,
        "years_served",
        at_risk.alias("still_inside"),
        (remaining_months / at_risk).alias("mean_months_left"),
        (F.col("exits") / at_risk).alias("share_out_in_a_year"),
    )


def pooled_hazard(stays: DataFrame, min_stays: int = 100) -> DataFrame:
    """Compute release rates, pooling offences with fewer than ``min_stays`` as ``OTHER|<class>``."""
    histogram_df = _with_cohort_size(
        duration_histogram(stays, by=("crime_type", "crime_class"))
    )
    offence_group = F.when(
        F.col("cohort_size") >= min_stays, F.col("crime_type")
    ).otherwise(build_offence_key(F.lit("OTHER"), "crime_class"))
    offence_window = Window.partitionBy("crime_type", "offence_group").orderBy(
        "duration"
    )
    pooled_df = (
        histogram_df.withColumn("offence_group", offence_group)
        .withColumn("opens_member", F.row_number().over(offence_window) == 1)
        .groupBy("offence_group", "duration")
        .agg(
            F.count_if("opens_member").alias("offences"), F.sum("exits").alias("exits")
        )
        .withColumn(
            "offences", F.sum("offences").over(Window.partitionBy("offence_group"))
        )
    )
    return release_hazard(pooled_df, ["offence_group"])


def compute_span_hazard(
    spans_df: DataFrame,
    by: Sequence[str],
    step_column: str,
    last_step: int,
    exits: Column,
) -> DataFrame:
    """Compute exit rates for people at risk from ``span_start`` to ``span_end``, inclusive.

    ``exits`` indicates whether a span ends in an exit rather than being censored. Empty spans are
    ignored, and steps with nobody at risk are omitted.
    """
    non_empty_df = spans_df.where(F.col("span_start") <= F.col("span_end"))
    counts_df = count_spans(
        non_empty_df, by, step_column, last_step, marked=exits
    ).select(
        *by,
        step_column,
        (F.col("still_open") + F.col("ends")).alias("at_risk"),
        F.col("marked_ends").alias("exits"),
    )
    return with_hazard(counts_df.where(F.col("at_risk") > 0))


def period_hazard(stays: DataFrame, years: range = RECENT_YEARS) -> DataFrame:
    """Compute release rates from months served within ``years`` only, regardless of start date."""
    period_steps = get_time_steps(years)
    spans_df = stays.withColumns(
        {
            "span_start": F.greatest(
                period_steps[0] + 1 - F.col("time_step"), F.lit(1)
            ),
            "span_end": F.least(
                period_steps[-1] + 1 - F.col("time_step"), cap_duration()
            ),
        }
    )
    return compute_span_hazard(
        spans_df,
        OFFENCE_KEY,
        "duration",
        CAP_MONTHS,
        F.col("span_end") == cap_duration(),
    )

"""Survival analysis of actual releases, treating people still in custody as right-censored."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import LATER_ERA_START, SNAPSHOT_DAY, YEARS
from cohortflow.functions.lengths import stay_days, stay_months
from cohortflow.operators.series import (
    fill_step_gaps,
    reverse_cumulative_window,
    cumulative_window,
)

# The 95th percentile of the chi-squared distribution with one degree of freedom.
CHI_SQUARED_95 = 3.841


def censor_stays(stays: DataFrame, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Keep stays begun before ``as_of``; add ``is_released`` and ``observed_days`` at that date."""
    return stays.where(F.col("admitted") < as_of).withColumns(
        {
            "is_released": F.coalesce(F.col("released_on") <= as_of, F.lit(False)),
            "observed_days": stay_days(
                "admitted", F.least("released_on", F.lit(as_of))
            ),
        }
    )


def kaplan_meier(counts: DataFrame, group_col: str, event_col: str) -> DataFrame:
    """Add ``at_risk``, ``hazard`` and ``survival`` to event and censored counts per duration."""
    at_risk = F.sum(F.col(event_col) + F.col("censored")).over(
        reverse_cumulative_window([group_col], "duration")
    )
    survival = F.product(1 - F.col("hazard")).over(
        cumulative_window([group_col], "duration")
    )
    return (
        counts.select(
            group_col, "duration", at_risk.alias("at_risk"), event_col, "censored"
        )
        .withColumn("hazard", F.col(event_col) / F.col("at_risk"))
        .withColumn("survival", survival)
    )


def censored_survival(stays: DataFrame, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Build the Kaplan-Meier table per offence and month of stay."""
    is_released = F.col("is_released")
    counts = (
        censor_stays(stays, as_of)
        .groupBy("crime_type", stay_months("observed_days").alias("duration"))
        .agg(
            F.count_if(is_released).alias("releases"),
            F.count_if(~is_released).alias("censored"),
        )
    )
    return kaplan_meier(counts, "crime_type", "releases")


def release_log_rank(
    stays: DataFrame, recent_from: date = LATER_ERA_START, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run a log-rank test of recent vs. earlier admissions per offence, at the 5% level."""
    is_recent = F.col("admitted") >= recent_from
    is_released = F.col("is_released")
    at_risk_window = reverse_cumulative_window(["crime_type"], "observed_days")
    daily_counts = (
        censor_stays(stays, as_of)
        .groupBy("crime_type", "observed_days")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
            F.count_if(is_released).alias("releases"),
            F.count_if(is_released & is_recent).alias("recent_releases"),
        )
        .withColumns(
            {
                "at_risk": F.sum(F.col("earlier") + F.col("recent")).over(
                    at_risk_window
                ),
                "recent_at_risk": F.sum("recent").over(at_risk_window),
            }
        )
    )
    at_risk = F.col("at_risk")
    releases = F.col("releases")
    recent_share = F.col("recent_at_risk") / at_risk
    variance_term = (
        releases
        * recent_share
        * (1 - recent_share)
        * F.try_divide(at_risk - releases, at_risk - 1)
    )
    test_stats = daily_counts.groupBy("crime_type").agg(
        F.sum("earlier").alias("earlier_stays"),
        F.sum("recent").alias("recent_stays"),
        F.sum("recent_releases").alias("observed"),
        F.sum(releases * recent_share).alias("expected"),
        F.sum(F.zeroifnull(variance_term)).alias("variance"),
    )
    deviation = F.col("observed") - F.col("expected")
    variance = F.col("variance")
    return test_stats.where(
        (F.col("earlier_stays") > 0) & (F.col("recent_stays") > 0)
    ).withColumn(
        "differs", (variance > 0) & (deviation * deviation > variance * CHI_SQUARED_95)
    )


def cohort_release_triangle(stays: DataFrame, last_year: int = YEARS[-1]) -> DataFrame:
    """Compute the share actually released within 1, 2, ... years, per admission year and class.

    Each cohort's follow-up period is ``last_year`` minus its admission year.
    """
    cohort_cols = ["admit_year", "crime_class"]
    follow_up_years = last_year - F.col("admit_year")
    years_served = F.ceil(F.col("los_days") / 365).cast("int")
    is_release_observed = F.col("released_on").isNotNull() & (
        years_served <= follow_up_years
    )
    # Censored stays only contribute to the cohort size, so they can be assigned to any year.
    counts = (
        stays.withColumn("admit_year", F.year("admitted"))
        .where(follow_up_years >= 1)
        .groupBy(
            *cohort_cols,
            F.when(is_release_observed, years_served).otherwise(1).alias("years_after"),
        )
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_release_observed).alias("leavers"),
        )
    )
    triangle = fill_step_gaps(
        counts, cohort_cols, "years_after", first=1, last=follow_up_years
    ).select(
        *cohort_cols,
        "years_after",
        F.sum("members").over(Window.partitionBy(*cohort_cols)).alias("stays"),
        F.sum("leavers")
        .over(cumulative_window(cohort_cols, "years_after"))
        .alias("released"),
    )
    return triangle.withColumn("released_share", F.col("released") / F.col("stays"))

"""Length-of-stay statistics and comparisons with sentences, projected releases and parole dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_DAYS, LIFE_RELEASE, SNAPSHOT_DAY
from cohortflow.functions.dates import parse_date
from cohortflow.functions.lengths import (
    TERM_DAYS_PER_MONTH,
    cap_duration,
    projected_release,
    term_days,
)
from cohortflow.functions.text import or_blank
from cohortflow.operators.series import exact_percentile, with_cumulative_weights
from cohortflow.operators.shaping import (
    with_pushdown_barrier,
    explode_structs,
    make_struct,
)


def stay_summary(
    stays: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90), cap: int = CAP_DAYS
) -> DataFrame:
    """Compute the exact mean and percentiles of the capped length of stay in days, per offence.

    Uses a histogram of at most ``cap`` rows per offence to avoid sorting individual stays.
    """
    histogram = stays.groupBy(
        "crime_type", cap_duration("los_days", cap).alias("days")
    ).agg(
        F.count("*").alias("exits"), F.count_if(F.col("los_days") > cap).alias("capped")
    )
    return (
        with_cumulative_weights(histogram, ["crime_type"], "days", "exits")
        .groupBy("crime_type")
        .agg(
            F.sum("exits").alias("stays"),
            F.sum("capped").alias("over_cap"),
            (F.sum(F.col("exits") * F.col("days")) / F.sum("exits")).alias("mean_days"),
            *(exact_percentile("days", p).alias(f"p{p}_days") for p in percentiles),
        )
    )


def projected_release_error(stays: DataFrame) -> DataFrame:
    """Summarize actual minus projected release date in days, per admission year and class.

    Life sentences are excluded.
    """
    released_stays = stays.where(F.col("released_on").isNotNull()).select(
        F.year("admitted").alias("admit_year"),
        "crime_class",
        "released_on",
        projected_release().alias("projected"),
    )
    error_days = F.datediff("released_on", "projected")
    return (
        with_pushdown_barrier(released_stays, "projected")
        .where(F.col("projected") != LIFE_RELEASE)
        .groupBy("admit_year", "crime_class")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(error_days < 0).alias("early"),
            F.count_if(error_days == 0).alias("on_time"),
            F.count_if(error_days > 0).alias("late"),
            F.avg(error_days).alias("mean_error_days"),
            F.avg(F.abs(error_days)).alias("mean_abs_error_days"),
        )
    )


def sentence_served_share(stays: DataFrame) -> DataFrame:
    """Compare mean time served with the mean minimum and maximum sentence, per offence.

    Includes only actual releases where both sentence terms parse to a positive length.
    """
    released_stays = stays.where(F.col("released_on").isNotNull()).select(
        "crime_type",
        "los_days",
        term_days("min_sentence").alias("min_days"),
        term_days("max_sentence").alias("max_days"),
    )
    means = (
        with_pushdown_barrier(released_stays, "min_days", "max_days")
        .where((F.col("min_days") > 0) & (F.col("max_days") > 0))
        .groupBy("crime_type")
        .agg(
            F.count("*").alias("stays"),
            (F.avg("min_days") / TERM_DAYS_PER_MONTH).alias("mean_min_months"),
            (F.avg("max_days") / TERM_DAYS_PER_MONTH).alias("mean_max_months"),
            (F.avg("los_days") * 12 / 365).alias("mean_served_months"),
        )
    )
    served_months = F.col("mean_served_months")
    return means.withColumns(
        {
            "share_of_min": served_months / F.col("mean_min_months"),
            "share_of_max": served_months / F.col("mean_max_months"),
        }
    )


def standardized_stay_ratios(
    stays: DataFrame, dimensions: Sequence[str] = ("sex", "ethnicity", "county")
) -> DataFrame:
    """Compute each group's ratio of observed to expected months served.

    Uses indirect standardization: a ratio above 1 means longer stays than the average for the
    same offence and admission year.
    """
    dimension_structs = [
        make_struct(dimension=name, group_value=or_blank(name)) for name in dimensions
    ]
    stratum_cols = ["crime_type", "admit_year", "dimension"]
    group_totals = (
        stays.select(
            "*",
            F.year("admitted").alias("admit_year"),
            explode_structs(*dimension_structs),
        )
        .groupBy(*stratum_cols, "group_value")
        .agg(F.count("*").alias("members"), F.sum(cap_duration()).alias("months"))
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    stratum_mean_months = F.sum("months").over(stratum_window) / F.sum("members").over(
        stratum_window
    )
    return (
        group_totals.withColumn("expected", F.col("members") * stratum_mean_months)
        .groupBy("dimension", "group_value")
        .agg(
            F.sum("members").alias("stays"),
            F.sum("months").alias("observed_months"),
            F.sum("expected").alias("expected_months"),
        )
        .withColumn("ratio", F.col("observed_months") / F.col("expected_months"))
    )


def parole_wait(stays: DataFrame, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Summarize the wait from parole eligibility to release, per eligibility year and class.

    Includes only people eligible on or before ``as_of``.
    """
    cohort_cols = ["eligible_year", "crime_class"]
    parole_dates = stays.select(
        "crime_class",
        "released_on",
        parse_date("parole_eligibility_date").alias("eligible_on"),
    )
    wait_days = F.datediff("released_on", "eligible_on")
    histogram = (
        with_pushdown_barrier(parole_dates, "eligible_on")
        .where(F.col("eligible_on") <= as_of)
        .withColumn("eligible_year", F.year("eligible_on"))
        .groupBy(*cohort_cols, F.greatest(wait_days, F.lit(0)).alias("days"))
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(wait_days <= 0).alias("released_by_then"),
            F.count_if(wait_days > 0).alias("released_later"),
            F.count_if(wait_days.isNull()).alias("not_released"),
        )
    )
    count_cols = ("eligible", "released_by_then", "released_later", "not_released")
    return (
        with_cumulative_weights(histogram, cohort_cols, "days", "released_later")
        .groupBy(*cohort_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            exact_percentile("days", 50).alias("median_wait_days"),
        )
    )

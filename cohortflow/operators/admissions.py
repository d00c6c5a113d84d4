"""Admission metrics: trends, rollups, level shifts, re-entries and reporting delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import MODEL_START_STEP, YEARS
from cohortflow.functions.dates import month_index
from cohortflow.functions.lengths import cap_duration
from cohortflow.operators.cleaning import (
    add_admission_columns,
    is_in_custody,
    filter_known_offence,
)
from cohortflow.operators.outflows import count_monthly_admissions, step_bounds
from cohortflow.operators.series import (
    fill_step_gaps,
    cumulative_window,
    with_cumulative_weights,
)
from cohortflow.session import materialize


def admission_trends(stays: DataFrame) -> DataFrame:
    """Build a gap-free monthly series per offence with 12-month totals, their ratio and a rank."""
    # Referencing the count lets the bounds reuse the series' shuffle, avoiding a second scan.
    counts_df = count_monthly_admissions(stays).where(F.col("admissions") > 0)
    bounds = step_bounds(counts_df).select(F.struct("first_step", "last_step")).scalar()
    series_df = fill_step_gaps(
        counts_df,
        ["crime_type"],
        "time_step",
        bounds["first_step"],
        bounds["last_step"],
    )

    def lag_running_total(months_ago: int) -> Column:
        offence_window = Window.partitionBy("crime_type").orderBy("time_step")
        return F.lag("so_far", months_ago, 0).over(offence_window)

    rank_window = Window.partitionBy("time_step").orderBy(F.desc("last_12"))
    return (
        series_df.withColumn(
            "so_far",
            F.sum("admissions").over(cumulative_window(["crime_type"], "time_step")),
        )
        .select(
            *series_df.columns,
            (F.col("so_far") - lag_running_total(12)).alias("last_12"),
            (lag_running_total(12) - lag_running_total(24)).alias("previous_12"),
        )
        .withColumn("year_ratio", F.try_divide("last_12", "previous_12"))
        .withColumn("month_rank", F.rank().over(rank_window))
    )


def admissions_rollup(stays: DataFrame) -> DataFrame:
    """Roll up stays, distinct people and capped months by year, class and offence."""
    rollup_keys = ["admit_year", "crime_class", "crime_type"]
    level = (
        F.when(F.grouping("admit_year") == 1, "total")
        .when(F.grouping("crime_class") == 1, "year")
        .when(F.grouping("crime_type") == 1, "class")
        .otherwise("offence")
    )
    return (
        stays.withColumn("admit_year", F.year("admitted"))
        .rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("stays"),
            F.count_distinct("person_id").alias("people"),
            F.sum(cap_duration()).alias("custody_months"),
        )
        .select("level", *rollup_keys, "stays", "people", "custody_months")
    )


def admission_level_shifts(
    stays: DataFrame, last_step: int = MODEL_START_STEP, min_months: int = 24
) -> DataFrame:
    """Find each offence's best change point in mean admissions over months 1 to ``last_step``.

    Each segment covers at least ``min_months``. Splitting ``n`` months with total ``T`` after ``k``
    months with total ``S`` lowers the squared error in proportion to ``(nS - kT)^2 / (k(n - k))``.
    Gains are compared as an integer quotient and a remainder, so that ties are exact at any volume
    and resolve to the earliest month.
    """
    counts_df = count_monthly_admissions(
        stays.where(F.col("time_step").between(1, last_step))
    )
    series_df = fill_step_gaps(counts_df, ["crime_type"], "time_step", 1, last_step)
    splits_df = with_cumulative_weights(
        series_df, ["crime_type"], "time_step", "admissions"
    ).where(F.col("time_step").between(min_months, last_step - min_months))

    months_before = F.col("time_step")
    total_before = F.col("reached")
    total = F.col("total")
    imbalance = (total_before * last_step - total * months_before).cast(
        "decimal(16, 0)"
    )
    numerator = imbalance * imbalance
    denominator = months_before * (last_step - months_before)
    remainder = numerator % denominator
    candidate = F.struct(
        ((numerator - remainder) / denominator).alias("whole_gain"),
        (remainder.cast("double") / denominator).alias("part_gain"),
        (-months_before).alias("earliness"),
        (months_before + 1).alias("shift_step"),
        (total_before / months_before).alias("mean_before"),
        ((total - total_before) / (last_step - months_before)).alias("mean_after"),
    )
    best_split_df = splits_df.groupBy("crime_type").agg(F.max(candidate).alias("best"))
    return best_split_df.select(
        "crime_type", "best.shift_step", "best.mean_before", "best.mean_after"
    )


def reentry_flows(records: DataFrame) -> DataFrame:
    """Aggregate re-entries, which cleaning drops, by month of latest receipt and offence."""
    days_since_first = F.datediff("last_received", "admitted")
    return (
        add_admission_columns(filter_known_offence(records))
        .where(days_since_first > 0)
        .groupBy(month_index("last_received").alias("time_step"), "crime_type")
        .agg(
            F.count("*").alias("reentries"),
            F.count_if(is_in_custody()).alias("still_held"),
            F.avg(days_since_first).alias("mean_days_since_first"),
        )
    )


def admission_completeness(stays: DataFrame, years: range = YEARS) -> DataFrame:
    """Return the filed and the expected final stay counts per admission year and offence.

    Records arrive late in the yearly files, so recent years are undercounted. The chain-ladder
    method estimates from older years how much a count grows with each year of reporting delay, and
    derives ``share_filed`` from the remaining growth. The same share applies to all offences.

    Admissions before the first of ``years`` are treated as complete. Their initial filings were not
    observed, so they are listed but show no growth. Admissions after the last year get no estimate.
    """
    admit_year = F.col("admit_year")
    delay = F.col("delay")
    counts_df = materialize(
        stays.where(F.col("source_year").between(years[0], years[-1]))
        .withColumn("admit_year", F.year("admitted"))
        .withColumn("delay", F.greatest(F.col("source_year") - admit_year, F.lit(0)))
        .groupBy("admit_year", "crime_type", "delay")
        .count()
    )
    observed_df = counts_df.where(admit_year.between(years[0], years[-1]))
    filings_df = observed_df.groupBy("admit_year", "delay").agg(
        F.sum("count").alias("filed")
    )
    triangle_df = fill_step_gaps(
        filings_df, ["admit_year"], "delay", 0, years[-1] - admit_year
    ).withColumn(
        "so_far", F.sum("filed").over(cumulative_window(["admit_year"], "delay"))
    )
    share_filed_earlier = 1 - F.zeroifnull(
        F.try_divide(F.sum("filed"), F.sum("so_far"))
    )
    shares_df = (
        triangle_df.where(delay > 0)
        .groupBy("delay")
        .agg(share_filed_earlier.alias("known_before"))
        .withColumn(
            "admit_year", F.explode(F.sequence(years[-1] + 1 - delay, F.lit(years[-1])))
        )
        .groupBy("admit_year")
        .agg(F.product("known_before").alias("share_filed"))
    )
    return (
        counts_df.groupBy("admit_year", "crime_type")
        .agg(F.sum("count").alias("stays"))
        .join(shares_df, "admit_year", "left")
        .withColumn(
            "share_filed",
            F.when(admit_year <= years[-1], F.nvl("share_filed", F.lit(1.0))),
        )
        .withColumn("expected_stays", F.try_divide("stays", "share_filed"))
    )

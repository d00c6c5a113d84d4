"""Approximate aggregations for very large extracts. Tasks emit bounded-size sketches, not rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import YEARS
from cohortflow.functions.dates import parse_date
from cohortflow.functions.offences import collect_offence_keys
from cohortflow.functions.text import or_blank
from cohortflow.operators.shaping import with_pushdown_barrier

# A rank error of at most 1/1000 for percentiles, and a standard error of 0.8% for distinct counts.
PERCENTILE_ACCURACY = 1000
HLL_LOG2_BUCKETS = 14
# Sketch counters per potentially frequent value. Keeps the error below 6% of the threshold.
COUNTERS_PER_VALUE = 50


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values in at least ``min_share`` of rows, with ``estimated_rows`` and ``total_rows``.

    Builds a frequent-items sketch in one pass, so rare values are never shuffled. The sketch never
    underestimates: there are no false negatives, but values just below the threshold may appear.
    """
    max_frequent_values = math.ceil(1 / min_share)
    sketch_sizes = F.lit(2 * max_frequent_values), F.lit(
        COUNTERS_PER_VALUE * max_frequent_values
    )
    summary = df.agg(
        F.call_function("approx_top_k", F.col(column), *sketch_sizes).alias("top"),
        F.count("*").alias("total_rows"),
    )
    candidates = summary.select(
        F.inline("top").alias(column, "estimated_rows"), "total_rows"
    )
    return candidates.where(F.col("estimated_rows") / F.col("total_rows") >= min_share)


def approx_stay_quantiles(
    stays: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``los_days`` per county and class, without interpolation."""
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = stays.groupBy(or_blank("county").alias("county"), "crime_class").agg(
        F.count("*").alias("stays"),
        F.percentile_approx("los_days", probabilities, PERCENTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "lengths")
    )
    return quantiles.select(
        "*", percentile_entries.alias("percentile", "los_days")
    ).select("county", "crime_class", "percentile", "stays", "los_days")


def approx_distinct_people(
    records: DataFrame, years: range = YEARS, window_years: int = 3
) -> DataFrame:
    """Estimate distinct people admitted per county over rolling windows within ``years``.

    Each record is added to one yearly HyperLogLog sketch. Each window is the union of
    ``window_years`` consecutive sketches.
    """
    admissions = records.where(F.col("person_id").isNotNull()).select(
        "person_id",
        or_blank("county").alias("county"),
        F.year(parse_date("date_received_original")).alias("year"),
    )
    year = F.col("year")
    return (
        with_pushdown_barrier(admissions, "year")
        .where(year.between(years[0], years[-1]))
        .groupBy("county", "year")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("person_id", HLL_LOG2_BUCKETS).alias("sketch"),
        )
        .withColumn("end_year", F.explode(F.sequence(year, year + (window_years - 1))))
        .where(F.col("end_year").between(years[0] + window_years - 1, years[-1]))
        .groupBy("county", "end_year")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
        )
    )


def approx_frequent_charge_sets(
    records: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the complete charge sets on roughly ``min_share`` or more of records with charges."""
    charge_sets = records.select(
        F.array_join(collect_offence_keys(), " + ").alias("charge_set")
    )
    non_empty_sets = with_pushdown_barrier(charge_sets, "charge_set").where(
        F.col("charge_set") != ""
    )
    return approx_frequent_values(non_empty_sets, "charge_set", min_share)

"""Confidence intervals for each offence's mean stay, from a bootstrap clustered by person."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.lengths import cap_duration

# Resamples are drawn in blocks of this size to bound task memory.
BLOCK_SIZE = 100


def bootstrap_mean_stay(
    stays: DataFrame, n_resamples: int = 1000, min_people: int = 50, seed: int = 0
) -> DataFrame:
    """Return each offence's mean capped months, with standard error and 95% percentile interval.

    A person's stays are not independent, so people are resampled with all their stays. People with
    the same stay count and total months are interchangeable, so a resample is one multinomial draw
    over those categories. This is equivalent to the full bootstrap, at a cost independent of the
    number of people. The draws depend only on ``seed`` and the offence.
    """
    block_sizes = [
        min(BLOCK_SIZE, n_resamples - start)
        for start in range(0, n_resamples, BLOCK_SIZE)
    ]

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def bootstrap_offence(
        offence_hash: int,
        people: np.ndarray,
        stay_counts: np.ndarray,
        months: np.ndarray,
    ) -> tuple[float, ...]:
        rng = np.random.default_rng([seed, int(offence_hash) % 2**64])
        n_people = people.sum()
        draws = (
            rng.multinomial(n_people, people / n_people, size) for size in block_sizes
        )
        means = np.concatenate(
            [(weights @ months) / (weights @ stay_counts) for weights in draws]
        )
        return means.std(ddof=1), *np.percentile(means, [2.5, 97.5])

    @F.pandas_udf("std_error double, low_months double, high_months double")
    def bootstrap_udf(
        offence_hash: pd.Series,
        people: pd.Series,
        stay_counts: pd.Series,
        months: pd.Series,
    ) -> pd.DataFrame:
        rows = map(bootstrap_offence, offence_hash, people, stay_counts, months)
        return pd.DataFrame(rows, columns=["std_error", "low_months", "high_months"])

    frequency = F.col("alike")
    offences = (
        stays.where(F.col("person_id").isNotNull())
        .groupBy("crime_type", "person_id")
        .agg(F.count("*").alias("visits"), F.sum(cap_duration()).alias("months"))
        .groupBy("crime_type", "visits", "months")
        .agg(F.count("*").alias("alike"))
        .groupBy("crime_type")
        .agg(
            F.sum(frequency).alias("people"),
            F.sum(frequency * F.col("visits")).alias("stays"),
            F.sum(frequency * F.col("months")).alias("total_months"),
            F.sort_array(F.collect_list(F.struct("visits", "months", "alike"))).alias(
                "kinds"
            ),
        )
        .where(F.col("people") >= min_people)
    )
    error_bars = bootstrap_udf(
        F.xxhash64("crime_type"), "kinds.alike", "kinds.visits", "kinds.months"
    )
    mean = (F.col("total_months") / F.col("stays")).alias("mean_months")
    return offences.withColumn("bars", error_bars).select(
        "crime_type", "people", "stays", mean, "bars.*"
    )

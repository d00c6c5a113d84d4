"""Two-parameter Weibull release curves per offence, fitted by censored maximum likelihood."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.survival import censor_stays

MAX_ITERATIONS = 200
TOLERANCE = 1e-13


def fit_stay_weibull(stays: DataFrame, min_releases: int = 30) -> DataFrame:
    """Estimate the Weibull ``shape``, ``scale_days`` and ``median_days`` of each offence.

    An offence needs at least ``min_releases`` releases. One must be shorter than its longest
    observed stay, or the likelihood has no maximum. Each fit uses counts aggregated by observed
    duration rather than individual stays.
    """

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def fit_offence(
        days: np.ndarray, stay_counts: np.ndarray, release_counts: np.ndarray
    ) -> tuple[float, float]:
        """Find the root of the profile score (decreasing in shape) by bracketed Newton steps."""
        log_days = np.log(days / days.max())
        mean_log_released = release_counts @ log_days / release_counts.sum()
        lower, shape, upper = 0.0, 1.0, np.inf
        for _ in range(MAX_ITERATIONS):
            weights = stay_counts * np.exp(shape * log_days)
            weighted_mean = weights @ log_days / weights.sum()
            score = 1 / shape + mean_log_released - weighted_mean
            step = score / (
                shape**-2 + weights @ (log_days - weighted_mean) ** 2 / weights.sum()
            )
            if abs(step) <= TOLERANCE * shape:
                break
            lower, upper = (shape, upper) if score > 0 else (lower, shape)
            shape = (
                shape + step if lower < shape + step < upper else (lower + upper) / 2
            )
        return shape, days.max() * (weights.sum() / release_counts.sum()) ** (1 / shape)

    @F.pandas_udf("shape double, scale_days double")
    def fit_udf(
        days: pd.Series, stay_counts: pd.Series, release_counts: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_offence, days, stay_counts, release_counts),
            columns=["shape", "scale_days"],
        )

    min_release_days = F.min(F.when(F.col("released") > 0, F.col("days")))
    offences_df = (
        censor_stays(stays)
        .groupBy("crime_type", F.col("observed_days").alias("days"))
        .agg(F.count("*").alias("ended"), F.count_if("is_released").alias("released"))
        .groupBy("crime_type")
        .agg(
            F.sum("ended").alias("stays"),
            F.sum("released").alias("releases"),
            (min_release_days < F.max("days")).alias("has_maximum"),
            F.sort_array(F.collect_list(F.struct("days", "ended", "released"))).alias(
                "counts"
            ),
        )
        .where((F.col("releases") >= min_releases) & F.col("has_maximum"))
    )
    fitted_df = offences_df.withColumn(
        "curve", fit_udf("counts.days", "counts.ended", "counts.released")
    )
    median_days = F.col("scale_days") * F.pow(F.log(F.lit(2.0)), 1 / F.col("shape"))
    return fitted_df.select("crime_type", "stays", "releases", "curve.*").withColumn(
        "median_days", median_days
    )

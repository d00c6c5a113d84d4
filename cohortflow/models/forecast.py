"""A year-ahead forecast of monthly admissions per offence.

Per-offence counts are too noisy to estimate seasonality. The forecast is therefore the offence's
exponentially weighted level, multiplied by a seasonal index pooled across all offences.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.outflows import count_monthly_admissions
from cohortflow.session import materialize

LAST_TRAINING_STEP = 228
HORIZON = 12
# Candidate half-lives in months. One is selected by validating on the last training year.
HALF_LIVES = (12, 6, 24, 48)
# Weight of the seasonal index's flat prior, in years of observations.
SEASON_PRIOR_YEARS = 4.0


def seasonal_index(monthly_totals: Mapping[int, int]) -> list[float]:
    """Return twelve seasonal factors with mean 1, indexed by ``step % 12``.

    Each month contributes the ratio of its total admissions to the centred 12-month moving average.
    A month without admissions means intake was paused, and the next month includes the backlog, so
    both are excluded.
    """
    ratios_by_month = [[] for _ in range(12)]
    for step, total in monthly_totals.items():
        window_totals = [
            monthly_totals.get(step + offset, 0) for offset in range(-6, 6)
        ]
        if step - 1 in monthly_totals and window_totals[0] and window_totals[-1]:
            ratios_by_month[step % 12].append(total / np.mean(window_totals))
    index = np.array(
        [
            (sum(ratios) + SEASON_PRIOR_YEARS) / (len(ratios) + SEASON_PRIOR_YEARS)
            for ratios in ratios_by_month
        ]
    )
    return (index / index.mean()).tolist()


def _sum_weighted_admissions(condition: Column, weight: Column | int = 1) -> Column:
    return F.sum(F.when(condition, F.col("admissions") * weight).otherwise(0))


def _exponentially_weighted_mean(
    half_life: float, first_step: int, last_step: int
) -> Column:
    """Aggregate admissions to an exponentially weighted mean, treating missing months as zero."""
    decay = 0.5 ** (1 / half_life)
    lag = last_step - F.col("time_step")
    total_weight = (1 - decay ** (last_step - first_step + 1)) / (1 - decay)
    return _sum_weighted_admissions(lag >= 0, F.pow(decay, lag)) / total_weight


def _select_half_life(history: DataFrame, first_step: int, last_step: int) -> float:
    """Return the half-life that best predicts the last year's mean from the preceding months."""
    cutoff = last_step - HORIZON
    if first_step > cutoff:
        return HALF_LIVES[0]
    holdout_mean = _sum_weighted_admissions(F.col("time_step") > cutoff) / HORIZON
    residuals = {
        f"miss{half_life}": _exponentially_weighted_mean(half_life, first_step, cutoff)
        - holdout_mean
        for half_life in HALF_LIVES
    }
    squared_errors = (
        history.groupBy("crime_type")
        .agg(
            *((residual * residual).alias(name) for name, residual in residuals.items())
        )
        .agg(*map(F.sum, residuals))
        .first()
    )
    return HALF_LIVES[int(np.argmin(squared_errors))]


def forecast_admissions(
    stays: DataFrame, last_step: int = LAST_TRAINING_STEP
) -> DataFrame:
    """Return the next twelve months' actual and forecast counts per offence seen by ``last_step``."""
    step = F.col("time_step")
    counts = materialize(
        count_monthly_admissions(stays.where(step <= last_step + HORIZON))
    )
    history = counts.where(step <= last_step)
    # Safe to collect: there is only one row per calendar month.
    monthly_totals = dict(history.groupBy("time_step").sum("admissions").collect())
    first_step = min(monthly_totals, default=last_step)
    half_life = _select_half_life(history, first_step, last_step)

    forecast_steps = range(last_step + 1, last_step + HORIZON + 1)
    actuals = F.array(
        *(_sum_weighted_admissions(step == month) for month in forecast_steps)
    )
    seasonal_factors = F.lit(seasonal_index(dict(sorted(monthly_totals.items()))))
    return (
        counts.groupBy("crime_type")
        .agg(
            F.min(step).alias("first_seen"),
            _exponentially_weighted_mean(half_life, first_step, last_step).alias(
                "level"
            ),
            F.map_from_arrays(F.lit(list(forecast_steps)), actuals).alias("actuals"),
        )
        .where(F.col("first_seen") <= last_step)
        .select(
            "crime_type", F.explode("actuals").alias("time_step", "actual"), "level"
        )
        .withColumn("forecast", F.col("level") * seasonal_factors[F.pmod(step, 12)])
        .drop("level")
    )

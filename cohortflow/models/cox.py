"""A stratified Cox proportional hazards model of release, with Breslow's method for ties.

Each Newton step is one Spark job. It sums risk-weighted moments per stratum and day, takes their
reverse cumulative sums over time to get the risk sets, and returns one row: the likelihood and its
derivatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import LATER_ERA_START
from cohortflow.functions.dates import parse_date
from cohortflow.functions.text import is_non_empty
from cohortflow.operators.minimums import attach_minimums
from cohortflow.operators.series import reverse_cumulative_window
from cohortflow.operators.shaping import (
    with_pushdown_barrier,
    create_literal_df,
    explode_structs,
    make_struct,
)
from cohortflow.operators.survival import censor_stays
from cohortflow.session import materialize

MAX_ITERATIONS = 60
MAX_STEP = 5.0
TOLERANCE = 1e-8
# An eigenvalue of the information matrix below this, per event and unit of variance, means the
# likelihood is flat or unbounded in that direction.
MIN_INFORMATION = 1e-10
MIN_RISK = 1e-300
MINIMUM_TERM_CAP_YEARS = 25.0


class CoxFit(NamedTuple):
    """Row and event counts, plus estimates that are None if there is no unique finite maximum."""

    rows: int
    events: int
    coefficients: np.ndarray | None = None
    std_errors: np.ndarray | None = None


class _LikelihoodEvaluation(NamedTuple):
    """The log partial likelihood, gradient and information matrix at the given coefficients."""

    coefficients: np.ndarray
    value: float
    gradient: np.ndarray
    information: np.ndarray


class _PartialLikelihood:
    """The partial likelihood of materialized rows. Covariates are centred to avoid overflow."""

    def __init__(self, rows: DataFrame, covariates: Sequence[str]):
        summary = rows.agg(
            F.count("*"),
            F.count_if("event"),
            F.array(*map(F.avg, covariates)),
            F.array(*map(F.stddev_pop, covariates)),
            F.array(
                *(F.avg(F.when(F.col("event"), F.col(name))) for name in covariates)
            ),
        ).first()
        self.rows, self.events = summary[:2]
        self._means, self.spreads, event_means = np.array(summary[2:], dtype=float)
        self._event_sums = self.events * (event_means - self._means)
        self._weights = [f"weight{i}" for i in range(len(covariates))]
        linear_predictor = " + ".join(
            f"{weight} * {name}" for weight, name in zip(self._weights, covariates)
        )
        self._risk = F.greatest(F.exp(F.expr(linear_predictor)), F.lit(MIN_RISK))
        self._centred = rows.withColumns(
            {
                name: F.col(name) - float(mean)
                for name, mean in zip(covariates, self._means)
            }
        )

        self._upper = np.triu_indices(len(covariates))
        index_pairs = list(zip(*self._upper))
        moments = {"mass": "risk"}
        moments |= {f"sum{i}": f"risk * {name}" for i, name in enumerate(covariates)}
        moments |= {
            f"sum{i}_{j}": f"risk * {covariates[i]} * {covariates[j]}"
            for i, j in index_pairs
        }
        risk_set_window = reverse_cumulative_window(["stratum"], "time")
        self._per_day = [
            F.expr(f"sum({term}) AS {name}") for name, term in moments.items()
        ]
        self._risk_sets = [
            F.sum(name).over(risk_set_window).alias(name) for name in moments
        ]
        self._totals = [
            "sum(events * ln(mass))",
            *(f"sum(events * (sum{i} / mass))" for i in range(len(covariates))),
            *(
                f"sum(events * (sum{i}_{j} / mass - (sum{i} / mass) * (sum{j} / mass)))"
                for i, j in index_pairs
            ),
        ]

    def at(self, coefficients: np.ndarray) -> _LikelihoodEvaluation:
        """Evaluate the log partial likelihood and its derivatives in one pass over the rows.

        The coefficients are passed as data rather than inlined as constants, so every pass reuses
        the same generated code.
        """
        weights = make_struct(**dict(zip(self._weights, coefficients.tolist())))
        totals = (
            self._centred.select("*", explode_structs(weights))
            .withColumn("risk", self._risk)
            .groupBy("stratum", "time")
            .agg(F.count_if("event").alias("events"), *self._per_day)
            .select("events", *self._risk_sets)
            .selectExpr(*self._totals)
            .first()
        )
        log_risk_sum, expected_sums, covariances = np.split(
            np.array(totals), [1, 1 + len(coefficients)]
        )
        information = np.empty((len(coefficients), len(coefficients)))
        information[self._upper] = information.T[self._upper] = covariances
        log_likelihood = coefficients @ self._event_sums - log_risk_sum[0]
        return _LikelihoodEvaluation(
            coefficients, log_likelihood, self._event_sums - expected_sums, information
        )


def fit_cox(rows: DataFrame, covariates: Sequence[str]) -> CoxFit:
    """Fit a stratified Cox model by Newton's method.

    ``rows`` needs a ``stratum``, an integer ``time``, a boolean ``event`` and numeric covariates.
    """
    likelihood = _PartialLikelihood(materialize(rows), covariates)
    empty_fit = CoxFit(likelihood.rows, likelihood.events)
    if not likelihood.events or not likelihood.spreads.all():
        return empty_fit
    information_scale = likelihood.events * np.outer(
        likelihood.spreads, likelihood.spreads
    )

    current = likelihood.at(np.zeros(len(covariates)))
    step_limit = MAX_STEP
    for _ in range(MAX_ITERATIONS):
        if (
            np.linalg.eigvalsh(current.information / information_scale).min()
            < MIN_INFORMATION
        ):
            break
        covariance = np.linalg.inv(current.information)
        step = covariance @ current.gradient
        step_size = np.abs(step).max()
        if step_size < TOLERANCE:
            std_errors = np.sqrt(covariance.diagonal())
            return empty_fit._replace(
                coefficients=current.coefficients + step, std_errors=std_errors
            )
        candidate = likelihood.at(
            current.coefficients + step * min(1.0, step_limit / step_size)
        )
        rounding_tolerance = 1e-12 * (1 + abs(current.value))
        if (
            np.isfinite(candidate.information).all()
            and candidate.value >= current.value - rounding_tolerance
        ):
            current, step_limit = candidate, MAX_STEP
        else:
            step_limit = min(step_limit, step_size) / 2
    return empty_fit


def _release_covariates() -> dict[str, Column]:
    minimum_years = F.least(F.greatest("mm", F.lit(0.0)), F.lit(MINIMUM_TERM_CAP_YEARS))
    return {
        "female": F.col("sex").eqNullSafe("FEMALE"),
        "age_decades": F.datediff("admitted", "born") / 3650,
        "second_charge": is_non_empty("class2"),
        "since_2010": F.col("admitted") >= LATER_ERA_START,
        "minimum_years": minimum_years,
    }


def fit_release_cox(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Estimate release hazard ratios for sex, age, a second charge, era and the mandatory minimum.

    Each class has its own baseline hazard. Stays without a birth date before admission are
    excluded, and an unlisted offence is treated as having no minimum.
    """
    covariates = _release_covariates()
    stays_with_dob = with_pushdown_barrier(
        censor_stays(stays).withColumn("born", parse_date("dob")), "born"
    )
    model_input = attach_minimums(
        stays_with_dob.where(F.col("born") < F.col("admitted")), minimums
    ).select(
        F.col("crime_class").alias("stratum"),
        F.col("observed_days").alias("time"),
        F.col("is_released").alias("event"),
        *(value.cast("double").alias(name) for name, value in covariates.items()),
    )
    fit = fit_cox(model_input, list(covariates))
    hazard_ratios = std_errors = [None] * len(covariates)
    if fit.coefficients is not None:
        hazard_ratios, std_errors = (
            np.exp(fit.coefficients).tolist(),
            fit.std_errors.tolist(),
        )
    return create_literal_df(
        stays.sparkSession,
        [
            (*estimate, fit.rows, fit.events)
            for estimate in zip(covariates, hazard_ratios, std_errors)
        ],
        "factor string, hazard_ratio double, std_error double, stays bigint, releases bigint",
    )

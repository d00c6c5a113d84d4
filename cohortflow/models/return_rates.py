"""Predict the probability of a return to prison within three years by logistic regression.

The log odds are the sum of effects for age, length of stay, sex and class, plus a per-offence
offset. Features are coarsely binned, so the regression runs on at most a few thousand aggregated
rows regardless of the number of releases. Offences have too high a cardinality for that, so their
offsets are computed in Spark.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import CLASSES
from cohortflow.functions.dates import parse_date
from cohortflow.functions.lengths import cap_duration
from cohortflow.models.training import is_held_out, weighted_sum
from cohortflow.operators.cleaning import add_derived_columns
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.people import (
    FOLLOW_UP_DAYS,
    compute_days_to_return,
    is_follow_up_release,
)
from cohortflow.session import materialize

PLAUSIBLE_AGE_RANGE = (14, 100)
TYPICAL_AGE, TYPICAL_MONTHS = 35, 24
# Standard deviations of the normal priors on feature coefficients and on offence offsets.
TRAIT_SPREAD, OFFENCE_SPREAD = 1.0, 0.3
NEWTON_ITERATIONS = 25


def _feature_columns() -> dict[str, Column]:
    age = (F.datediff("admitted", "born") + F.col("los_days")) / 365.25
    centred_age_decades = F.when(
        age.between(*PLAUSIBLE_AGE_RANGE), F.rint((age - TYPICAL_AGE) / 5) / 2
    )
    features = {
        "constant": F.lit(1),
        "age_at_release": F.zeroifnull(centred_age_decades),
        "age_unknown": centred_age_decades.isNull(),
        "stay_doublings": F.rint(F.log2(cap_duration() / TYPICAL_MONTHS)),
        "female": F.col("sex").eqNullSafe("FEMALE"),
        **{f"class_{name}": F.col("crime_class") == name for name in CLASSES},
    }
    return {name: value.cast("double") for name, value in features.items()}


def _build_labelled_releases(records: DataFrame) -> DataFrame:
    """Return each release in the follow-up cohort with its model inputs and ``returned`` label."""
    join_keys = ["person_id", "released_on"]
    returns = compute_days_to_return(records).where(
        F.col("days_to_return") <= FOLLOW_UP_DAYS
    )
    returns = materialize(returns.select(*join_keys, F.lit(True).alias("returned")))
    input_cols = [
        "record_id",
        "admitted",
        "los_days",
        "los_months",
        "sex",
        "crime_class",
        "crime_type",
    ]
    releases = (
        add_derived_columns(records)
        .where(is_follow_up_release())
        .select(*join_keys, *input_cols, parse_date("dob").alias("born"))
    )
    return (
        skew_aware_join(releases, returns, join_keys, "left")
        .drop(*join_keys)
        .fillna(False)
    )


def _fit_logistic_regression(
    training: DataFrame, features: list[str]
) -> np.ndarray | None:
    """Fit a ridge logistic regression to aggregated counts by Newton's method.

    Return the coefficients, or None if ``training`` is empty.
    """
    counts = (
        training.groupBy(*features).agg(F.count("*"), F.count_if("returned")).collect()
    )
    if not counts:
        return None
    table = np.array(sorted(counts))
    design = table[:, :-2]
    releases = table[:, -2]
    returns = table[:, -1]
    coefficients = np.zeros(len(features))
    penalty = np.eye(len(features)) / TRAIT_SPREAD**2
    for _ in range(NEWTON_ITERATIONS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (returns - releases * probability) - penalty @ coefficients
        )
        information = (
            design.T * (releases * probability * (1 - probability)) @ design + penalty
        )
        coefficients += np.linalg.solve(information, gradient)
    return coefficients


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def predict_return_rates(records: DataFrame) -> DataFrame:
    """Fit on the training split; return each held-out release's outcome and predicted probability."""
    features = _feature_columns()
    releases = materialize(_build_labelled_releases(records)).withColumns(features)
    training = releases.where(~is_held_out())
    held_out = releases.where(is_held_out())
    output_cols = ["record_id", "admitted", "returned"]
    coefficients = _fit_logistic_regression(training, list(features))
    if coefficients is None:
        return held_out.limit(0).select(*output_cols, F.lit(0.0).alias("probability"))

    # Take one penalized Newton step from zero, so offences with few releases get offsets near zero.
    log_odds = weighted_sum(features, coefficients)
    gradient = F.count_if("returned") - F.sum("usual")
    information = F.sum(F.col("usual") * (1 - F.col("usual"))) + OFFENCE_SPREAD**-2
    offsets = (
        training.withColumn("usual", _sigmoid(log_odds))
        .groupBy("crime_type")
        .agg((gradient / information).alias("offset"))
    )
    return skew_aware_join(
        held_out, materialize(offsets), ["crime_type"], "left"
    ).select(
        *output_cols, _sigmoid(log_odds + F.zeroifnull("offset")).alias("probability")
    )

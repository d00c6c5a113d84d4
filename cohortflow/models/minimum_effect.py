"""Estimate the effect of a mandatory minimum on length of stay by coarsened exact matching.

Treated stays (those under a minimum) are compared with control stays for offences whose listed
minimum is zero, matched on class, admission period, sex, age and having a second charge. Unlisted
offences are not used as controls: their minimum is unknown, and many are misspellings of offences
that have one.

The estimate is causal only to the extent that these covariates capture offence severity. The most
severe classes have no offence without a minimum, so their effect cannot be identified. They are
compared with the nearest class that has controls, but that gap confounds the minimum with the
difference between the classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import CLASSES
from cohortflow.functions.dates import parse_date
from cohortflow.functions.lengths import cap_duration
from cohortflow.functions.offences import extract_offence_class
from cohortflow.functions.text import is_non_empty
from cohortflow.operators.minimums import attach_minimums
from cohortflow.session import materialize

PERIOD_YEARS = 5
AGE_BAND_YEARS = 15
MIN_CONTROLS = 2


def _matching_covariates() -> dict[str, Column]:
    age_band = F.floor(F.datediff("admitted", "born") / (365.25 * AGE_BAND_YEARS))
    return {
        "period": F.floor(F.year("admitted") / PERIOD_YEARS),
        "female": F.col("sex").eqNullSafe("FEMALE"),
        "age_band": F.least(F.greatest(age_band, F.lit(0)), F.lit(3)),
        "second_charge": is_non_empty("class2"),
    }


def _nearest_control_class(control_classes: list[str]) -> Column:
    """Map each row's class to the nearest class with controls, preferring the more severe on ties."""
    nearest = F.lit(None).cast("string")
    for index, name in enumerate(CLASSES if control_classes else ()):
        control_class = min(
            sorted(control_classes), key=lambda other: abs(CLASSES.index(other) - index)
        )
        nearest = F.when(F.col("crime_class") == name, control_class).otherwise(nearest)
    return nearest


def minimum_effect_estimate(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Estimate the months that a positive minimum adds to the capped length of stay, per offence.

    ``mean_months`` and ``comparison_months`` are the means of the ``matched_stays`` and of their
    controls. ``effect_months`` is the difference, ``std_error`` its standard error and
    ``effect_share`` its share of the mean. All are null for an offence with no match. When
    ``same_class`` is false the effect is also null, and the difference is reported as
    ``class_gap_months``.
    """
    covariates = _matching_covariates()
    months = cap_duration().cast("double")
    stay_stats = (
        stays.withColumn("born", parse_date("dob"))
        .withColumns(covariates)
        .groupBy("crime_type", *covariates)
        .agg(
            F.count("*").alias("size"),
            F.sum(months).alias("months"),
            F.sum(months * months).alias("squares"),
        )
        .withColumn("crime_class", extract_offence_class("crime_type"))
    )
    strata = materialize(attach_minimums(stay_stats, minimums).dropna(subset="mm"))
    size = F.col("size")
    sum_months = F.col("months")
    sum_squares = F.col("squares")

    sum_squared_deviations = F.sum(sum_squares) - F.sum(sum_months) ** 2 / F.sum(size)
    controls = (
        strata.where((F.col("mm") == 0) & F.col("crime_class").isin(*CLASSES))
        .groupBy(F.col("crime_class").alias("control_class"), *covariates)
        .agg(
            F.sum(size).alias("controls"),
            (F.sum(sum_months) / F.sum(size)).alias("usual"),
            F.try_divide(sum_squared_deviations / F.sum(size), F.sum(size) - 1).alias(
                "usual_variance"
            ),
        )
        .where(F.col("controls") >= MIN_CONTROLS)
    )
    control_classes = controls.agg(F.collect_set("control_class")).first()[0]

    control_mean = F.col("usual")
    num_matched = F.sum(F.when(control_mean.isNotNull(), size))
    effect = F.sum(sum_months - size * control_mean) / num_matched
    diff_variance = (
        F.sum(sum_squares - 2 * control_mean * sum_months + size * control_mean**2)
        / num_matched
        - effect**2
    )
    variance = F.try_divide(diff_variance, num_matched - 1)
    variance += F.sum(size**2 * F.col("usual_variance")) / num_matched**2
    comparison_mean = F.sum(size * control_mean) / num_matched
    same_class = F.col("same_class")
    return (
        strata.where(F.col("mm") > 0)
        .withColumn("control_class", _nearest_control_class(control_classes))
        .withColumn("same_class", F.col("control_class") == F.col("crime_class"))
        .join(controls, ["control_class", *covariates], "left")
        .groupBy("crime_type", "mm", "control_class", "same_class")
        .agg(
            F.sum(size).alias("stays"),
            F.zeroifnull(num_matched).alias("matched_stays"),
            (comparison_mean + effect).alias("mean_months"),
            comparison_mean.alias("comparison_months"),
            F.when(same_class, effect).alias("effect_months"),
            F.when(same_class, F.sqrt(F.abs(variance))).alias("std_error"),
            F.when(same_class, effect / (comparison_mean + effect)).alias(
                "effect_share"
            ),
            F.when(~same_class, effect).alias("class_gap_months"),
        )
    )

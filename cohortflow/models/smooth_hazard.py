"""Smoothed monthly release hazard per offence, with hierarchical shrinkage for rare offences.

Training stay durations are kernel-smoothed over neighbouring months. Each offence's distribution
is shrunk towards its class, each class towards the overall distribution, and that towards a
uniform prior, so every month has a non-zero probability.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_MONTHS
from cohortflow.functions.lengths import cap_duration
from cohortflow.functions.offences import extract_offence_class
from cohortflow.models.training import is_held_out, shrunk_share
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.series import fill_step_gaps, reverse_cumulative_window
from cohortflow.session import materialize

# Prior strength, as a pseudo-count of stays, at the offence, class and overall levels.
OFFENCE_PRIOR = 4.0
CLASS_PRIOR = 10.0
OVERALL_PRIOR = 20.0
# Prevents rates from rounding to 0 or 1 in floating point, regardless of the number of stays.
MIN_PROBABILITY = 1e-9


def _apply_kernel_smoothing(
    counts_df: DataFrame, by: Sequence[str], bandwidth: float
) -> DataFrame:
    """Return the triangular-kernel ``mass`` per group and month, and each group's ``total``.

    The kernel widens with duration. Stays at the cap form a separate bucket and are not smoothed.
    """
    duration = F.col("duration")
    radius = (
        F.when(duration < CAP_MONTHS, F.round(duration * bandwidth))
        .otherwise(0)
        .cast("int")
    )
    kernel_weight = (F.col("reach") + 1 - F.abs("offset")) / (F.col("reach") + 1) ** 2
    mass_df = (
        counts_df.groupBy(*by, "duration")
        .agg(F.sum("stays").alias("stays"))
        .withColumn("reach", radius)
        .withColumn("offset", F.explode(F.sequence(-F.col("reach"), "reach")))
        .groupBy(*by, cap_duration(duration + F.col("offset")).alias("duration"))
        .agg(F.sum(F.col("stays") * kernel_weight).alias("mass"))
    )
    filled_df = fill_step_gaps(mass_df, by, "duration", 1, CAP_MONTHS)
    return filled_df.withColumn("total", F.sum("mass").over(Window.partitionBy(*by)))


def smooth_release_hazard(stays: DataFrame, bandwidth: float = 0.4) -> DataFrame:
    """Estimate the ``hazard`` per offence for months 1 to the cap, using training stays only.

    ``bandwidth`` is the kernel radius as a fraction of the stay's duration and must be below 0.5.
    """
    counts_df = materialize(
        stays.groupBy("crime_type", cap_duration().alias("duration")).agg(
            F.count_if(~is_held_out()).alias("stays")
        )
    ).withColumn("family", extract_offence_class("crime_type"))
    mass = F.col("mass")
    total = F.col("total")
    prior = F.col("prior")

    overall_df = counts_df.groupBy("duration").agg(F.sum("stays").alias("everyone"))
    total_stays = counts_df.agg(F.sum("stays")).scalar()
    overall_share = shrunk_share(
        F.col("everyone"), total_stays, 1 / CAP_MONTHS, OVERALL_PRIOR
    )
    class_share = shrunk_share(mass, total, overall_share, CLASS_PRIOR)
    class_priors_df = (
        _apply_kernel_smoothing(counts_df, ["family"], bandwidth)
        .join(overall_df, "duration", "left")
        .select("family", "duration", class_share.alias("prior"))
    )

    offences_df = _apply_kernel_smoothing(counts_df, ["crime_type"], bandwidth)
    offences_df = offences_df.withColumn("family", extract_offence_class("crime_type"))
    release_prob = shrunk_share(mass, total, prior, OFFENCE_PRIOR) + MIN_PROBABILITY
    at_risk_prob = F.sum(release_prob).over(
        reverse_cumulative_window(["crime_type"], "duration")
    )
    return skew_aware_join(
        offences_df, materialize(class_priors_df), ["family", "duration"]
    ).select(
        "crime_type",
        "duration",
        F.round(total).cast("long").alias("training_stays"),
        (release_prob / at_risk_prob).alias("hazard"),
    )

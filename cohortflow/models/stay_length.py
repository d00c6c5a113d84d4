"""Length-of-stay prediction from the features known at admission.

The prediction is the median of the most similar training stays, since the median minimizes the
absolute error. Peer groups fall back from the exact sentence to the offence and finally all stays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.lengths import cap_duration, sentence_days
from cohortflow.functions.offences import extract_offence_class
from cohortflow.models.training import is_held_out
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.series import exact_percentile, with_cumulative_weights
from cohortflow.session import materialize

PROFILE_COLUMNS = ["min_sentence", "max_sentence", "crime_type"]
PEER_GROUP_KEY = ["level", "peers"]
GLOBAL_PEER_GROUP = "everyone"
BANDS_PER_DOUBLING = 3


def _peer_groups() -> Column:
    """Explode a profile into peer groups, most specific first; null for unparseable sentences."""
    min_days = sentence_days("min_sentence")
    max_days = sentence_days("max_sentence")
    min_band, max_band = (
        F.floor(F.log2(days + 1) * BANDS_PER_DOUBLING) for days in (min_days, max_days)
    )
    group_keys = [
        F.concat(min_days.cast("string"), F.lit(" to "), max_days.cast("string")),
        F.concat(min_band.cast("string"), F.lit(" to "), max_band.cast("string")),
        min_band.cast("string"),
        max_band.cast("string"),
        F.col("crime_type"),
        F.concat(F.lit("class "), extract_offence_class("crime_type")),
        F.lit(GLOBAL_PEER_GROUP),
    ]
    return F.posexplode(F.array(*group_keys)).alias(*PEER_GROUP_KEY)


def predict_stay_length(stays: DataFrame, min_peers: int = 3) -> DataFrame:
    """Fit on the training split and return actual and predicted capped months per held-out stay."""
    stays = stays.fillna("", PROFILE_COLUMNS).withColumn(
        "actual_months", cap_duration()
    )
    # Mask the length of held-out stays, but keep their profiles so that they get a prediction.
    training_months = F.when(~is_held_out(), F.col("actual_months")).alias("months")
    counts_df = materialize(stays.groupBy(*PROFILE_COLUMNS, training_months).count())

    peer_groups = _peer_groups()
    histogram_df = (
        counts_df.select("months", "count", peer_groups)
        .dropna()
        .groupBy(*PEER_GROUP_KEY, "months")
        .agg(F.sum("count").alias("stays"))
    )
    medians_df = (
        with_cumulative_weights(histogram_df, PEER_GROUP_KEY, "months", "stays")
        .where((F.col("total") >= min_peers) | (F.col("peers") == GLOBAL_PEER_GROUP))
        .groupBy(*PEER_GROUP_KEY)
        .agg(exact_percentile("months", 50).cast("double").alias("median"))
    )
    predictions_df = (
        counts_df.where(F.col("months").isNull())
        .select(*PROFILE_COLUMNS, peer_groups)
        .join(medians_df, PEER_GROUP_KEY)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.min_by("median", "level").alias("predicted_months"))
    )
    return skew_aware_join(
        stays.where(is_held_out()), materialize(predictions_df), PROFILE_COLUMNS
    ).select("record_id", "admitted", "actual_months", "predicted_months")

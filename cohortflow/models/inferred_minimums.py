"""Infer each offence's mandatory minimum from its observed sentences.

Sentences cluster at the minimum, with a few exceptions below it, so a low percentile estimates it.
For offences without a minimum, they cluster at the shortest sentence that courts impose. The
percentile and that cutoff are chosen by grid search to best reproduce the listed minimums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.lengths import LIFE_YEARS, TERM_DAYS_PER_YEAR, sentence_days
from cohortflow.operators.minimums import attach_minimums
from cohortflow.operators.series import exact_percentile, with_cumulative_weights
from cohortflow.operators.shaping import with_pushdown_barrier
from cohortflow.session import materialize

# Grid search candidates, in tie-breaking order.
CANDIDATE_PERCENTILES = (20, 15, 25, 10, 30, 5, 40, 50)
CANDIDATE_CUTOFF_YEARS = (0.5, 0.25, 0.75, 0.0, 1.0)
TOLERANCE_YEARS = 0.25


def _inferred_minimum_years(percentile: int, cutoff_years: float) -> Column:
    years_sql = f"least(p{percentile} / {TERM_DAYS_PER_YEAR}, {LIFE_YEARS})"
    return F.expr(f"if({years_sql} > {cutoff_years}, {years_sql}, 0)")


def infer_minimums(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Return each offence's parseable ``sentences`` count, listed ``mm`` and ``inferred_mm`` in years.

    Listed offences whose key has an even length are ``held_out``. Their minimums are excluded from
    the fit, so they indicate how reliable the estimates for unlisted offences are.
    """
    sentence_lengths = with_pushdown_barrier(
        stays.withColumn("days", sentence_days("min_sentence")), "days"
    )
    histogram = (
        sentence_lengths.dropna(subset="days").groupBy("crime_type", "days").count()
    )
    sentence_stats = (
        with_cumulative_weights(histogram, ["crime_type"], "days", "count")
        .groupBy("crime_type")
        .agg(
            F.sum("count").alias("sentences"),
            *(
                exact_percentile("days", percentile).alias(f"p{percentile}")
                for percentile in CANDIDATE_PERCENTILES
            ),
        )
    )
    is_held_out = F.col("mm").isNotNull() & (F.length("crime_type") % 2 == 0)
    offences = materialize(
        attach_minimums(sentence_stats, minimums).withColumn("held_out", is_held_out)
    )

    def score_candidate(candidate: tuple[int, float]) -> Column:
        is_within_tolerance = (
            F.abs(_inferred_minimum_years(*candidate) - F.col("mm")) <= TOLERANCE_YEARS
        )
        return F.zeroifnull(
            F.sum(F.when(is_within_tolerance, F.floor(F.sqrt("sentences"))))
        )

    candidates = [
        (percentile, cutoff)
        for percentile in CANDIDATE_PERCENTILES
        for cutoff in CANDIDATE_CUTOFF_YEARS
    ]
    scores = (
        offences.where("NOT held_out")
        .select(F.array(*map(score_candidate, candidates)))
        .first()[0]
    )
    best_estimate = _inferred_minimum_years(
        *candidates[scores.index(max(scores))]
    ).alias("inferred_mm")
    return offences.select("crime_type", "sentences", "mm", "held_out", best_estimate)

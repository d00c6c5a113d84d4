"""Impute blank felony classes by predicting a charge's class from its description.

Three feature types are applied in turn, each providing the prior for the next: character n-grams
shared with labelled descriptions, fuzzy matches within a typo, and exact matches. All counts are
aggregated per distinct description, ignoring spaces and ASCII case.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import CLASSES, NO_OFFENCE
from cohortflow.functions.offences import CHARGE_SLOTS
from cohortflow.functions.text import or_blank, normalize_text, typo_blocking_keys
from cohortflow.models.training import shrunk_share
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.session import materialize

FEATURE_TYPES = ("letters", "near", "same")
NGRAM_LENGTH = 5
CHARS_PER_EDIT = 10
# The prior weighs less than one charge slot, so weaker features break ties but never override
# stronger ones.
PRIOR_STRENGTH = 0.5


def _extract_features(descriptions: DataFrame) -> DataFrame:
    """Explode each ``plain`` description into one row per feature.

    ``evidence`` holds the feature type and ``clue`` the feature hash.
    """
    text = F.col("plain")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(text) - (NGRAM_LENGTH - 1), F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.xxhash64(F.substring(text, start, NGRAM_LENGTH))
    )
    feature_arrays = (
        ngrams,
        typo_blocking_keys(text, CHARS_PER_EDIT),
        F.array(F.xxhash64(text)),
    )
    features_by_type = explode_structs(
        *(
            make_struct(evidence=name, clues=hashes)
            for name, hashes in zip(FEATURE_TYPES, feature_arrays)
        )
    )
    feature_hash = F.explode(F.array_distinct("clues"))
    return (
        descriptions.select("*", features_by_type)
        .withColumn("clue", feature_hash)
        .drop("clues")
    )


def _count_class_votes(training: DataFrame) -> DataFrame:
    """Count the votes for each feature, with one column per class.

    Each charge slot is one vote. An n-gram instead splits a single vote between its classes and is
    down-weighted the more they disagree, so that common words carry little weight.
    """
    counts = (
        _extract_features(training)
        .groupBy("evidence", "clue")
        .pivot("grade", list(CLASSES))
        .sum("slots")
    )
    class_counts = [F.zeroifnull(name) for name in CLASSES]
    total = reduce(add, class_counts)
    purity = F.greatest(*class_counts) / total
    scale = F.when(F.col("evidence") == "letters", purity**4 / total).otherwise(1.0)
    return counts.withColumns(
        {name: count * scale for name, count in zip(CLASSES, class_counts)}
    )


def _update_class_probabilities(chances: Column, evidence: str) -> Column:
    """Update the prior class probabilities ``chances`` with the vote array in column ``evidence``."""
    total = F.aggregate(
        evidence, F.lit(0.0), lambda acc, votes: acc + F.zeroifnull(votes)
    )
    return F.zip_with(
        evidence,
        chances,
        lambda votes, prior: shrunk_share(votes, total, prior, PRIOR_STRENGTH),
    )


def _predict_class(
    feature_votes: DataFrame, class_counts: Mapping[str, int]
) -> DataFrame:
    """Return the most likely class and its probability as ``best``, per ``plain`` description.

    ``class_counts`` holds the overall number of charge slots per class and sets the initial prior.
    """

    def sum_votes(feature_type: str) -> Column:
        sums = (
            f"sum({name}) FILTER (WHERE evidence = '{feature_type}')"
            for name in CLASSES
        )
        return F.expr(f"array({', '.join(sums)})").alias(feature_type)

    priors = [
        class_counts.get(name, 0) / max(sum(class_counts.values()), 1)
        for name in CLASSES
    ]
    candidates = F.zip_with(
        reduce(_update_class_probabilities, FEATURE_TYPES, F.lit(priors)),
        F.lit(list(CLASSES)),
        lambda probability, name: make_struct(
            confidence=probability, predicted_class=name
        ),
    )
    vote_totals = feature_votes.groupBy("plain").agg(*map(sum_votes, FEATURE_TYPES))
    return vote_totals.select("plain", F.array_max(candidates).alias("best"))


def impute_offence_class(records: DataFrame) -> DataFrame:
    """Predict a class, with its probability, for each description that has unlabelled slots."""
    slots = [
        make_struct(crime=F.col(crime_col), grade=or_blank(class_col))
        for crime_col, class_col in CHARGE_SLOTS
    ]
    counts = materialize(
        records.select(explode_structs(*slots))
        .where(~F.col("crime").isin("", NO_OFFENCE) & F.col("grade").isin("", *CLASSES))
        .groupBy("crime", "grade")
        .agg(F.count("*").alias("slots"))
        .withColumn("plain", normalize_text("crime"))
    )
    training = counts.where(F.col("grade") != "")
    unlabelled = counts.where(F.col("grade") == "")
    class_counts = dict(training.groupBy("grade").sum("slots").collect())

    features = _extract_features(unlabelled.select("plain").distinct())
    best_classes = _predict_class(
        features.join(_count_class_votes(training), ["evidence", "clue"], "left"),
        class_counts,
    )
    predictions = unlabelled.join(best_classes, "plain").select(
        "crime",
        F.col("slots").alias("unclassed_slots"),
        "best.predicted_class",
        "best.confidence",
    )
    return predictions if class_counts else predictions.limit(0)

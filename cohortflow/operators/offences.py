"""Offence frequencies, charge co-occurrence and spelling canonicalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import SLOTS
from cohortflow.functions.offences import collect_offence_keys, extract_offence_class
from cohortflow.functions.text import normalize_text, typo_blocking_keys
from cohortflow.session import materialize

CHARS_PER_EDIT = 10


def distinct_offences(stays: DataFrame) -> DataFrame:
    """Return the distinct offence keys. Each spelling counts as a separate offence."""
    return stays.select("crime_type").distinct()


def offence_frequency(stays: DataFrame) -> DataFrame:
    """Count ``stays`` per offence."""
    return stays.groupBy("crime_type").agg(F.count("*").alias("stays"))


def top_offences(stays: DataFrame, limit: int = 500) -> DataFrame:
    """Return the top ``limit`` offences by stays with a 1-based ``position``; ties sort by key."""
    top = offence_frequency(stays).orderBy(F.desc("stays"), "crime_type").limit(limit)
    entry = F.struct((-F.col("stays")).alias("rarity"), "crime_type", "stays")
    sorted_entries = top.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(
        F.posexplode("entries").alias("index", "entry")
    ).select((F.col("index") + 1).alias("position"), "entry.crime_type", "entry.stays")


def charge_pairs(records: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of charges that share a record.

    A record has four charge slots, so it yields at most six pairs. Each charge is also paired with
    itself to count individual charge frequencies in the same pass.
    """
    exploded = records.select(collect_offence_keys().alias("charges")).select(
        "charges", F.posexplode("charges").alias("place", "charge_a")
    )
    paired_charge = F.explode(F.slice("charges", F.col("place") + 1, len(SLOTS)))
    counts = materialize(
        exploded.withColumn("charge_b", paired_charge)
        .groupBy("charge_a", "charge_b")
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.col("place") == 0).alias("leading"),
        )
    )
    is_self_pair = F.col("charge_a") == F.col("charge_b")
    self_pairs = counts.where(is_self_pair)
    charged_record_count = self_pairs.agg(F.sum("leading").cast("double")).scalar()
    frequency = self_pairs.select("charge_a", "together")
    frequency_product = F.col("rows_a").cast("double") * F.col("rows_b")
    return (
        counts.where(~is_self_pair)
        .join(frequency.toDF("charge_a", "rows_a"), "charge_a")
        .join(frequency.toDF("charge_b", "rows_b"), "charge_b")
        .withColumn(
            "lift", F.col("together") * charged_record_count / frequency_product
        )
        .select("charge_a", "charge_b", "together", "rows_a", "rows_b", "lift")
    )


def _find_misspellings(
    spelling_groups: DataFrame, min_frequency_ratio: int
) -> DataFrame:
    """Map each normalized key (``plain``) that is a typo of a far more frequent one to ``meant``."""
    normalized = F.col("plain")
    exact_match_cols = extract_offence_class(normalized), F.regexp_replace(
        normalized, "[^0-9]", ""
    )
    keyed = spelling_groups.withColumn(
        "key", F.explode(typo_blocking_keys(normalized, CHARS_PER_EDIT))
    )
    keyed = keyed.withColumn("key", F.xxhash64("key", *exact_match_cols))
    top_per_block = keyed.groupBy("key").agg(
        F.max(F.struct("stays", "plain", "usual")).alias("leader")
    )
    typos = materialize(
        keyed.join(top_per_block, "key")
        .where(F.col("leader.stays") >= F.col("stays") * min_frequency_ratio)
        .where(F.levenshtein(normalized, "leader.plain", 2) > 0)
        .groupBy("plain")
        .agg(F.max("leader").alias("leader"))
        .selectExpr("plain", "leader.plain AS target", "leader.usual AS meant")
    )
    misspelt_targets = typos.select(normalized.alias("target"))
    return typos.join(misspelt_targets, "target", "left_anti").drop("target")


def canonical_offences(stays: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Map each offence key to its ``canonical`` spelling, which is often the key itself.

    The model treats each spelling as a separate offence, so a misspelling gets a release curve
    estimated from a single stay. Keys that differ only in spaces or ASCII case map to their most
    frequent spelling. They map instead to an offence one typo away if it has at least
    ``min_frequency_ratio`` times as many stays. Class and digits must match exactly, since they
    distinguish degrees of the same offence.
    """
    spellings = materialize(
        offence_frequency(stays).withColumn("plain", normalize_text("crime_type"))
    )
    most_frequent = F.min_by(
        "crime_type", F.struct(-F.col("stays"), "crime_type")
    ).alias("usual")
    spelling_groups = spellings.groupBy("plain").agg(
        F.sum("stays").alias("stays"), most_frequent
    )
    return (
        spellings.join(spelling_groups.drop("stays"), "plain")
        .join(_find_misspellings(spelling_groups, min_frequency_ratio), "plain", "left")
        .select("crime_type", "stays", F.coalesce("meant", "usual").alias("canonical"))
    )

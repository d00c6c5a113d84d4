"""Queries for offences, charge combinations and mandatory minimums."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import cleaning, minimums, offences, scenarios, sketches
from cohortflow.sources.tables import read_minimums, read_records, read_stays

INSPECTED_OFFENCE = "BRINE SMUGGLING 3RD|B"


def top_offences(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the top offences by number of stays (500 by default)."""
    return offences.top_offences(read_stays(spark, data_dir), limit)


def canonical_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each offence key to its canonical spelling, inferred from the stays alone."""
    return offences.canonical_offences(read_stays(spark, data_dir))


def offence_cohort(
    spark: SparkSession, data_dir: str, key: str = INSPECTED_OFFENCE
) -> DataFrame:
    """Return the stays for one offence, to drill down into its rates."""
    return cleaning.offence_cohort(read_stays(spark, data_dir), key)


def charge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring charge pairs and their lift."""
    return offences.charge_pairs(read_records(spark, data_dir))


def approx_frequent_charge_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent complete charge sets."""
    return sketches.approx_frequent_charge_sets(read_records(spark, data_dir))


def attach_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stay to the mandatory minimum for its offence."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.attach_minimums(stays, lookup).select(
        "record_id", "admitted", "los_months", "crime_type", "mm"
    )


def minimum_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and unmatched offences in the minimums lookup, with counts of people."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.minimum_coverage(stays, lookup)


def suggest_minimum_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest lookup entry for each misspelt or unlisted offence key."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.suggest_minimum_keys(stays, lookup)


def sentences_at_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences below, at and above the mandatory minimum."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.sentences_at_minimum(stays, lookup)


def bed_days_under_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bed days per year and offence, in total and within a mandatory minimum."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.bed_days_under_minimum(stays, lookup)


def hazard_around_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute release hazard rates for the months before and after the mandatory minimum ends."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return minimums.hazard_around_minimum(stays, lookup)


def beds_freed_without_minimums(
    spark: SparkSession,
    data_dir: str,
    reduction: float = scenarios.DEFAULT_STAY_REDUCTION,
) -> DataFrame:
    """Estimate beds freed per offence by shortening minimum-sentence stays (default 25%)."""
    stays = read_stays(spark, data_dir)
    lookup = read_minimums(spark, data_dir)
    return scenarios.beds_freed_without_minimums(stays, lookup, reduction)

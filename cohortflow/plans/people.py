"""Person-level queries: record linkage and recidivism."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.models import person_matching
from cohortflow.operators import linkage, people, sketches
from cohortflow.sources.tables import read_records, read_stays


def observed_return_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure returns within one, two and three years, for comparison with the fixed schedule."""
    return people.observed_return_schedule(read_records(spark, data_dir))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return probability by month since release, including recent releases."""
    return people.return_curve(read_records(spark, data_dir))


def return_offence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offence transition matrix for people who return to prison."""
    return people.return_offence_matrix(read_stays(spark, data_dir))


def custody_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's overlapping stays into continuous custody spells."""
    return people.custody_spells(read_stays(spark, data_dir))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct people admitted per county over rolling three-year windows."""
    return sketches.approx_distinct_people(read_records(spark, data_dir))


def link_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records to people by shared IDs, or by name and date of birth."""
    return linkage.link_persons(read_records(spark, data_dir))


def match_persons_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match records to people, tolerating typos, aliases and unparseable birth dates."""
    return person_matching.match_persons_fuzzy(read_records(spark, data_dir))

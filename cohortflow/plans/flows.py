"""Queries for admissions, the custody population and scheduled releases."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import admissions, population
from cohortflow.sources.tables import read_records, read_stays


def admission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly admissions per offence with 12-month totals, ratio and rank."""
    return admissions.admission_trends(read_stays(spark, data_dir))


def admissions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up admissions, people and custody months by year, class and offence."""
    return admissions.admissions_rollup(read_stays(spark, data_dir))


def admission_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the largest level shift in admissions for each offence."""
    return admissions.admission_level_shifts(read_stays(spark, data_dir))


def reentry_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly re-entries to prison per offence."""
    return admissions.reentry_flows(read_records(spark, data_dir))


def monthly_stock_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the monthly prison population per offence from admissions and releases."""
    return population.monthly_stock_and_flow(read_stays(spark, data_dir))


def scheduled_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled releases from current custody and the remaining population by month."""
    return population.scheduled_releases(read_stays(spark, data_dir))


def population_by_age_and_time_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the custody population by class, sex, age and years served."""
    return population.population_by_age_and_time_served(read_stays(spark, data_dir))


def supervision_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people under post-release supervision by month and county."""
    return population.supervision_caseload(read_records(spark, data_dir))


def admission_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly admissions per offence, adjusted for reporting lag."""
    return admissions.admission_completeness(read_stays(spark, data_dir))

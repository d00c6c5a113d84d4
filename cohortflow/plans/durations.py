"""Queries for length of stay and release rates."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import life_tables, sketches, stay_lengths, survival
from cohortflow.sources.tables import read_stays


def release_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full life table for the release rates, numbered with the largest offence first."""
    return life_tables.build_life_table(read_stays(spark, data_dir))


def period_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent release rates using only time served from 2016 to 2020."""
    return life_tables.period_hazard(read_stays(spark, data_dir))


def pooled_hazard(
    spark: SparkSession, data_dir: str, min_stays: int = 100
) -> DataFrame:
    """Compute release rates with rare offences pooled by class."""
    return life_tables.pooled_hazard(read_stays(spark, data_dir), min_stays)


def remaining_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining length of stay by offence and years already served."""
    return life_tables.remaining_stay(read_stays(spark, data_dir))


def censored_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release rates and Kaplan-Meier survival from actual releases only."""
    return survival.censored_survival(read_stays(spark, data_dir))


def release_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each offence's release rates differ for admissions since 2010."""
    return survival.release_log_rank(read_stays(spark, data_dir))


def cohort_release_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share released within 1, 2, ... years, per admission year and class."""
    return survival.cohort_release_triangle(read_stays(spark, data_dir))


def stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, quartiles and 90th percentile of length of stay per offence."""
    return stay_lengths.stay_summary(read_stays(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay percentiles per county and class."""
    return sketches.approx_stay_quantiles(read_stays(spark, data_dir))


def projected_release_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of projected release dates as a proxy for actual release dates."""
    return stay_lengths.projected_release_error(read_stays(spark, data_dir))


def sentence_served_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual time served with the minimum and maximum sentence, per offence."""
    return stay_lengths.sentence_served_share(read_stays(spark, data_dir))


def standardized_stay_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stay lengths by sex, ethnicity and county, adjusted for offence and admission year."""
    return stay_lengths.standardized_stay_ratios(read_stays(spark, data_dir))


def parole_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from parole eligibility to release."""
    return stay_lengths.parole_wait(read_stays(spark, data_dir))

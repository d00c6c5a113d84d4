"""Jobs that process a single yearly file and compute release hazard rates by day of stay.

The year selects a file, not a date range, so late-filed admissions from earlier years are included.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortflow.conventions import CAP_DAYS
from cohortflow.operators.cleaning import clean_stays
from cohortflow.operators.life_tables import (
    daily_hazard,
    order_by_frequency,
    release_hazard,
)
from cohortflow.operators.model_tables import compute_base_counts
from cohortflow.schemas import DOUBLE, INT, TEXT, make_schema
from cohortflow.session import materialize
from cohortflow.sources.csv_files import (
    read_csv,
    refusing_broken_files,
    write_csv,
    write_timestamped_csv,
)
from cohortflow.sources.saved_files import SAVED_ADMISSIONS_CSV_SCHEMA
from cohortflow.sources.yearly_files import DEFAULT_DIALECT, DateDialect, scan_years

DAILY_HAZARD_SCHEMA = make_schema(LOS=INT, transition=DOUBLE, CRIME=TEXT)


class YearExports(NamedTuple):
    """Output paths written by :func:`export_year`."""

    admissions: str
    daily_hazard: str


def _write_daily_hazard(hazard: DataFrame, destination: str, year: int) -> str:
    rates = order_by_frequency(hazard).select("duration", "hazard", "crime_type")
    return write_csv(
        rates.toDF(*DAILY_HAZARD_SCHEMA.names), destination, f"transitions{year}"
    )


def export_daily_hazard(
    spark: SparkSession,
    input_folder: str,
    destination: str,
    year: int,
    dialect: DateDialect = DEFAULT_DIALECT,
) -> str:
    """Write daily release hazards to ``transitions<year>.csv``, most frequent offence first."""
    stays = clean_stays(scan_years(spark, input_folder, [year], dialect))
    with refusing_broken_files():
        hazard = materialize(daily_hazard(stays))
    return _write_daily_hazard(hazard, destination, year)


def export_year(
    spark: SparkSession,
    input_folder: str,
    destination: str,
    year: int,
    stamp: int | None = None,
    dialect: DateDialect = DEFAULT_DIALECT,
) -> YearExports:
    """Export the year's monthly admissions as a timestamped CSV, and its daily release hazards."""
    with refusing_broken_files():
        base_counts = compute_base_counts(
            scan_years(spark, input_folder, [year], dialect), "los_days", CAP_DAYS
        )
    admissions = base_counts.admissions.orderBy("time_step", "crime_type")
    prefix = f"admissions{year}_"
    admissions_paths = write_timestamped_csv(
        {prefix: admissions.toDF(*SAVED_ADMISSIONS_CSV_SCHEMA.names)},
        destination,
        stamp,
    )
    hazard_path = _write_daily_hazard(
        release_hazard(base_counts.histogram), destination, year
    )
    return YearExports(admissions_paths[prefix], hazard_path)


def read_year_admissions(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly admissions export with columns ``mo_no, crime, mo_bin``."""
    return read_csv(spark, path, SAVED_ADMISSIONS_CSV_SCHEMA).toDF(
        "mo_no", "crime", "mo_bin"
    )


def read_daily_hazard(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily release hazard export with columns ``los, transition, crime``."""
    return read_csv(spark, path, DAILY_HAZARD_SCHEMA).toDF("los", "transition", "crime")

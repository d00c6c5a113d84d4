"""Data quality queries for deliveries, raw records and the rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs import intake
from cohortflow.operators import deliveries, outflows, population, quality
from cohortflow.session import new_scratch_path
from cohortflow.sources.tables import read_records, read_stays, read_table


def audit_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit deliveries for missing years, unexpected files, missing columns and malformed lines."""
    return deliveries.audit_record_files(read_table(spark, data_dir, "record_lines"))


def scan_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered yearly files into one typed table, storing rejected lines separately."""
    lines = read_table(spark, data_dir, "record_lines")
    return intake.load_deliveries(lines, new_scratch_path(spark, "deliveries"))[
        "records"
    ]


def refuse_broken_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each delivered file in full, and report its status and what was stored."""
    lines = read_table(spark, data_dir, "record_lines")
    return intake.load_valid_files(lines, new_scratch_path(spark, "deliveries"))[
        "report"
    ]


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stays and quarantine tables, and return each dropped record with its reason."""
    output_dir = new_scratch_path(spark, "quarantine")
    tables = intake.quarantine_records(read_records(spark, data_dir), output_dir)
    return tables["quarantine"].select("record_id", "source_year", "reason")


def profile_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats, tokens and unparseable values of each date column per yearly file."""
    return quality.profile_date_columns(read_records(spark, data_dir))


def contradictory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with inconsistent dates, status, sentences or charge slots."""
    return quality.contradictory_records(read_records(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filed more than once, and how often the model tables count them."""
    return quality.repeated_records(read_records(spark, data_dir))


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping the latest filing so that each commitment is counted once."""
    return quality.latest_filings(read_records(spark, data_dir))


def reconcile_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all in-custody records against the model's population, per offence."""
    return population.reconcile_population(read_records(spark, data_dir))


def missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with no admissions, which suggest missing data or a pause in admissions."""
    return outflows.missing_steps(
        read_stays(spark, data_dir).select("time_step").distinct()
    )

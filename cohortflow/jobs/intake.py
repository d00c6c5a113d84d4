"""Ingestion jobs that load valid data and quarantine the rest for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import YEARS
from cohortflow.functions.csv_lines import strip_carriage_return
from cohortflow.operators.cleaning import (
    clean_stays,
    get_dropped_records,
    select_stay_columns,
)
from cohortflow.operators.deliveries import (
    FILE_KEY,
    audit_record_files,
    parse_deliveries,
    source_year,
)
from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import Scratch
from cohortflow.sources.tables import write_new_tables


def load_deliveries(
    lines: DataFrame, destination: str, years: range = YEARS
) -> dict[str, DataFrame]:
    """Parse delivery lines, writing typed rows to ``records`` and invalid lines to ``rejected``."""
    return write_new_tables(destination, **parse_deliveries(lines, years)._asdict())


def load_valid_files(
    lines: DataFrame, destination: str, years: range = YEARS
) -> dict[str, DataFrame]:
    """Write ``stays`` from the delivered files that pass validation, rejecting other files in full.

    A file is rejected if its header lacks a required column, or if any line has malformed quoting
    or the wrong field count. Empty lines and the CR of a CRLF ending are ignored. ``refused`` lists
    the rejected files by name and reason, and ``report`` summarizes what was loaded from each file.
    """
    lines = lines.withColumn("line_text", strip_carriage_return("line_text"))
    lines = lines.where("line_text <> '' OR line_no = 1")
    is_valid = F.col("status") == "ok"
    with Scratch() as scratch:
        audit = audit_record_files(lines, years).where(
            "status NOT IN ('missing', 'unexpected')"
        )
        audit = scratch.keep(audit)
        valid_lines = skew_aware_join(
            lines, audit.where(is_valid).select(FILE_KEY), FILE_KEY, "left_semi"
        )
        stays = clean_stays(parse_deliveries(valid_lines, years).records)
        written_tables = write_new_tables(
            destination,
            stays=select_stay_columns(stays, "delivery_id"),
            refused=audit.where(~is_valid).withColumnRenamed("status", "reason"),
        )
        totals = (
            written_tables["stays"]
            .groupBy("delivery_id", "source_year")
            .agg(
                F.count("*").alias("stays"),
                F.count_distinct("crime_type").alias("offences"),
                F.sum("los_days").alias("total_days"),
            )
        )
        file_statuses = audit.select(
            "delivery_id",
            source_year(),
            F.when(is_valid, "loaded").otherwise(F.col("status")).alias("status"),
            F.when(is_valid, F.col("data_lines")).alias("records"),
        )
        report = file_statuses.join(
            totals, ["delivery_id", "source_year"], "left"
        ).fillna(0)
        return written_tables | write_new_tables(destination, report=report)


def quarantine_records(records: DataFrame, destination: str) -> dict[str, DataFrame]:
    """Write valid ``stays``, and write the other raw records to ``quarantine`` with a reason."""
    stays = select_stay_columns(clean_stays(records))
    return write_new_tables(
        destination, stays=stays, quarantine=get_dropped_records(records)
    )

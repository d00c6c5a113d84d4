"""Validate and parse deliveries of yearly CSV files, stored as one row per line.

``lines_df`` has the columns ``delivery_id, file_name, line_no, line_text``. Line 1 is the header.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import YEARS
from cohortflow.functions.csv_lines import field_count, split_fields, unquote
from cohortflow.functions.dates import parse_date
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.shaping import with_pushdown_barrier
from cohortflow.schemas import (
    COMMITMENT_COLUMNS,
    DATE_COLUMNS,
    REQUIRED_COLUMNS,
    header_name,
    year_file_name,
)

FILE_KEY = ["delivery_id", "file_name"]


class ParsedLines(NamedTuple):
    """Typed records parsed from valid lines, and rejected lines with their rejection reason."""

    records: DataFrame
    rejected: DataFrame


def source_year() -> Column:
    """Extract the year from the ``file_name`` of a yearly file."""
    return F.regexp_substr("file_name", F.lit(r"\d+")).cast("int").alias("source_year")


def _header_names(fields_column: str) -> Column:
    """Return the header names except the first, which is the record ID regardless of its name."""
    return F.transform(F.slice(fields_column, 2, F.array_size(fields_column)), unquote)


def _parse_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``width`` and the index of each known column, or null if it is missing."""
    headers_df = (
        lines_df.where(F.col("line_no") == 1)
        .withColumn("fields", split_fields("line_text"))
        .withColumn("names", _header_names("fields"))
    )
    column_indexes = [
        F.nullifzero(F.array_position("names", header_name(name)))
        .cast("int")
        .alias(name)
        for name in COMMITMENT_COLUMNS
    ]
    return headers_df.select(
        *FILE_KEY, F.array_size("fields").alias("width"), *column_indexes
    )


def parse_deliveries(lines_df: DataFrame, years: range = YEARS) -> ParsedLines:
    """Parse the files for ``years`` into one table, mapping each file's columns by its own header.

    A line is rejected if it is malformed, its field count differs from the header's, or the header
    is missing or malformed. A column missing from a file is null; an empty field is ``''``.
    """
    expected_df = lines_df.where(
        F.col("file_name").isin([year_file_name(year) for year in years])
    )
    data_lines_df = expected_df.where(F.col("line_no") > 1)
    with_layout_df = skew_aware_join(
        data_lines_df, _parse_file_layouts(expected_df), FILE_KEY, "left"
    )

    line_width = F.col("found")
    header_width = F.col("width")
    reason = (
        F.when(header_width.isNull(), "bad_header")
        .when(line_width.isNull(), "malformed")
        .when(line_width != header_width, "wrong_width")
    )
    with_count_df = with_pushdown_barrier(
        with_layout_df.withColumn("found", field_count("line_text")), "found"
    )

    with_fields_df = with_pushdown_barrier(
        with_layout_df.withColumn("fields", split_fields("line_text")), "fields"
    )
    raw_records_df = with_fields_df.where(
        F.array_size("fields") == header_width
    ).select(
        "delivery_id",
        source_year(),
        "line_no",
        unquote(F.get("fields", 0)).alias("record_id"),
        *(unquote(F.get("fields", name)).alias(name) for name in COMMITMENT_COLUMNS),
    )
    return ParsedLines(
        records=raw_records_df.withColumns(
            {name: parse_date(name) for name in DATE_COLUMNS}
        ),
        rejected=with_count_df.where(reason.isNotNull()).select(
            *lines_df.columns, reason.alias("reason")
        ),
    )


def audit_record_files(lines_df: DataFrame, years: range = YEARS) -> DataFrame:
    """Return one row per expected or present file in each delivery, with its validation status.

    Lines are aggregated by field count before the header comparison, so no data line is shuffled.
    """
    line_no = F.col("line_no")
    required_headers = [header_name(name) for name in REQUIRED_COLUMNS]
    width_counts_df = lines_df.groupBy(
        *FILE_KEY,
        field_count("line_text").alias("width"),
        F.when(line_no == 1, F.col("line_text")).alias("header"),
    ).agg(F.count_if(line_no > 1).alias("lines"))

    header_width = F.max(F.when(F.col("header").isNotNull(), F.col("width")))
    missing_count = F.array_size(
        F.array_except(F.lit(required_headers), _header_names("fields"))
    )
    present_files_df = (
        width_counts_df.withColumn("fields", split_fields("header"))
        .withColumn(
            "fits", F.col("width") == header_width.over(Window.partitionBy(*FILE_KEY))
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.coalesce(F.min(missing_count), F.lit(len(required_headers))).alias(
                "missing_columns"
            ),
            F.sum("lines").alias("data_lines"),
            F.sum(F.when(F.col("fits"), 0).otherwise(F.col("lines"))).alias(
                "bad_lines"
            ),
        )
    )

    file_names = [year_file_name(year) for year in years]
    expected_files_df = lines_df.select("delivery_id").distinct()
    expected_files_df = expected_files_df.withColumn(
        "file_name", F.explode(F.lit(file_names))
    )
    status = (
        F.when(F.col("data_lines").isNull(), "missing")
        .when(~F.col("file_name").isin(file_names), "unexpected")
        .when(F.col("missing_columns") > 0, "bad_header")
        .when(F.col("bad_lines") > 0, "bad_lines")
        .otherwise("ok")
    )
    return (
        present_files_df.join(expected_files_df, FILE_KEY, "full")
        .select(
            *FILE_KEY,
            status.alias("status"),
            "missing_columns",
            "data_lines",
            "bad_lines",
        )
        .fillna(
            {"missing_columns": len(required_headers), "data_lines": 0, "bad_lines": 0}
        )
    )

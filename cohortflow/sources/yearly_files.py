"""Read the yearly record files, ``inmates<year>.csv``, into the records table schema.

Each year is a single file, or a directory of that name whose part files share a header. The first
column is the record ID; the others are resolved by name, so their order may vary by year. A file
is either read in full or rejected, regardless of size: records are never repaired or skipped.

Spark splits a file across tasks unless it contains multiline fields. Deliver a large year with
such fields as multiple part files so that they can be read in parallel.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.conventions import LIFE, NONE, YEARS
from cohortflow.functions.csv_lines import strip_carriage_return
from cohortflow.functions.dates import DATE_FORMATS, date_rewrites, parse_date
from cohortflow.schemas import (
    DATE_COLUMNS,
    DATE_OR_TOKEN_COLUMNS,
    FILE_COLUMNS,
    RECORDS_SCHEMA,
    REQUIRED_COLUMNS,
    TEXT,
    header_name,
    make_schema,
    year_file_name,
)
from cohortflow.sources import files
from cohortflow.sources.csv_files import (
    BadInputError,
    csv_reader,
    file_path_column,
    inspect_raw_lines,
    raise_bad_input,
)

YEAR_FILE_PATTERN = r"inmates(0|-?[1-9]\d*)\.csv"
ALL_DATE_COLUMNS = (*DATE_COLUMNS, *DATE_OR_TOKEN_COLUMNS)

# Disable column pruning, or the parser would not count the fields that a query does not select.
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}


@dataclass(frozen=True)
class DateDialect:
    """Date parsing options for an extract.

    ``date_formats`` are tried in order; see :func:`parse_date`. With ``strict_dates``, the job
    fails if a required date is not blank, a sentinel token or in one of these formats.
    """

    date_formats: Sequence[str] = DATE_FORMATS
    strict_dates: bool = False

    def __post_init__(self) -> None:
        try:
            date_rewrites(tuple(self.date_formats))
        except ValueError as error:
            raise BadInputError(str(error)) from None


DEFAULT_DIALECT = DateDialect()


class _FileLayout(NamedTuple):
    """Properties that files must share to be read in a single scan."""

    header: tuple[str, ...]
    in_parts: bool
    spanning: bool = False
    crlf: bool = False
    lf: bool = False


def get_year_path(folder: str, year: int) -> str:
    """Return the path of a year's records within a directory of yearly files."""
    return f"{folder}/{year_file_name(year)}"


def extract_year_from_path(path_col: str) -> Column:
    """Extract the year from the path of a yearly file or its part files; null for other paths."""
    year = F.regexp_extract(path_col, f"/{YEAR_FILE_PATTERN}(?:/[^/]+)?$", 1)
    return F.nullif(year, F.lit("")).cast("int")


def list_available_years(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted years that have a file in ``folder``, ignoring other file names."""
    file_names = (entry.name for entry in files.glob_entries(spark, folder, "*.csv"))
    return sorted(
        int(match[1])
        for name in file_names
        if (match := re.fullmatch(YEAR_FILE_PATTERN, name))
    )


def _read_layout(spark: SparkSession, path: str) -> _FileLayout:
    """Read and validate the header at ``path`` without triggering a Spark job."""
    if not files.exists(spark, path):
        raise BadInputError(f"{path} is missing")
    first_file = next(files.iter_data_files(spark, path), None)
    header_line = files.read_first_line(spark, first_file.path) if first_file else ""
    header = tuple(next(csv.reader([header_line])))
    missing_columns = [
        name for name in map(header_name, REQUIRED_COLUMNS) if name not in header[1:]
    ]
    if missing_columns:
        raise BadInputError(f"{path} lacks the columns {', '.join(missing_columns)}")
    if header_line.endswith("\r"):
        raise BadInputError(f"{path} ends its lines with neither LF nor CRLF")
    return _FileLayout(header, in_parts=first_file.name != path.rpartition("/")[2])


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Suffix duplicate names with their index, since Spark rejects case-insensitive duplicates."""
    lowercase_names = [name.lower() for name in header]
    return [
        name if lowercase_names.index(name.lower()) == index else f"{name}#{index}"
        for index, name in enumerate(header)
    ]


def _read_with_layout(
    spark: SparkSession, paths: list[str], layout: _FileLayout
) -> DataFrame:
    """Read files with the same layout in one scan. Spark validates each part file's header."""
    header = layout.header
    schema = make_schema(**dict.fromkeys(_deduplicate_column_names(header), TEXT))
    line_options = {"multiLine": False}
    if layout.spanning:
        line_options = {"lineSep": "\r\n" if layout.crlf and not layout.lf else "\n"}
    raw_df = (
        csv_reader(spark, schema)
        .options(
            enforceSchema=not layout.in_parts, **line_options, **STRICT_READ_OPTIONS
        )
        .csv(list(map(files.literal, paths)))
        .select(file_path_column(), "*")
        .toDF("_path", *(f"field{index}" for index in range(len(header))))
        .withColumn("source_year", extract_year_from_path("_path"))
    )
    if layout.crlf and layout.lf:
        last_field = f"field{len(header) - 1}"
        raw_df = raw_df.withColumn(last_field, strip_carriage_return(last_field))

    def build_select_expr(column: str) -> str:
        source_name = header_name(column)
        data_type = RECORDS_SCHEMA[column].dataType.simpleString()
        if source_name not in header[1:]:
            return f"cast(NULL AS {data_type}) AS {column}"
        field = f"field{header.index(source_name, 1)}"
        value_expr = (
            f"nvl({field}, '')"
            if data_type == "string"
            else f"try_cast({field} AS {data_type})"
        )
        return f"{value_expr} AS {column}"

    return raw_df.selectExpr(
        "nvl(field0, '') AS record_id",
        "source_year",
        *map(build_select_expr, FILE_COLUMNS),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _normalize_dates(records: DataFrame, dialect: DateDialect) -> DataFrame:
    """Validate dates in strict mode and normalize custom formats that later steps cannot parse."""

    def is_blank_or_sentinel(name: str) -> Column:
        return F.col(name).isin("", NONE, LIFE)

    def parse_column(name: str) -> Column:
        return parse_date(name, formats=dialect.date_formats)

    for name in ALL_DATE_COLUMNS if dialect.strict_dates else ():
        if name in REQUIRED_COLUMNS:
            error_template = (
                f"the year %s has a {header_name(name)} in no listed format: '%s'"
            )
            raise_expr = raise_bad_input(
                F.format_string(error_template, "source_year", name)
            ).isNull()
            records = records.where(
                is_blank_or_sentinel(name) | parse_column(name).isNotNull() | raise_expr
            )
    if tuple(dialect.date_formats) == DATE_FORMATS:
        return records
    return records.withColumns(
        {
            name: F.when(is_blank_or_sentinel(name), F.col(name)).otherwise(
                parse_column(name).cast("string")
            )
            for name in ALL_DATE_COLUMNS
        }
    )


def _read_record_files(
    spark: SparkSession, paths: Mapping[int, str], key_col: Column
) -> DataFrame:
    """Validate and read record files; ``key_col`` maps each file to its key in ``paths``."""
    layouts = {key: _read_layout(spark, path) for key, path in paths.items()}
    grouped_profiles = inspect_raw_lines(
        spark, list(paths.values()), len(REQUIRED_COLUMNS)
    ).groupBy(key_col)
    first_malformed_path = F.min(F.when(F.col("broken"), F.col("_path")))
    summary_df = grouped_profiles.agg(
        first_malformed_path, *map(F.bool_or, ("spanning", "crlf", "lf"))
    )
    for key, malformed_path, is_multiline, crlf, lf in summary_df.collect():
        if malformed_path:
            raise BadInputError(
                f"{unquote(malformed_path)} has a stray or open quote, or a blank record"
            )
        if is_multiline:
            layouts[key] = layouts[key]._replace(spanning=True, crlf=crlf, lf=lf)
    paths_by_layout = defaultdict(list)
    for key, layout in layouts.items():
        paths_by_layout[layout].append(paths[key])
    return union_by_name(
        _read_with_layout(spark, layout_paths, layout)
        for layout, layout_paths in paths_by_layout.items()
    )


def read_record_file(
    spark: SparkSession, path: str, dialect: DateDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read one record file. Empty fields become ``''`` and missing columns become null.

    ``source_year`` is parsed from the file name, and is null if it is not a yearly file name. With
    non-default date formats, dates are returned as ``YYYY-MM-DD``, or null if unparseable.
    """
    return _normalize_dates(
        _read_record_files(spark, {0: path}, F.lit(0).alias("only")), dialect
    )


def scan_years(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] = YEARS,
    dialect: DateDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the files for ``years`` as :func:`read_record_file` does, with one scan per layout.

    A missing file, missing required column or unclosed quote fails immediately. A record with the
    wrong number of fields fails the first job that reads it; see :func:`refusing_broken_files`.
    """
    paths = {year: get_year_path(folder, year) for year in years}
    return _normalize_dates(
        _read_record_files(spark, paths, extract_year_from_path("_path")), dialect
    )

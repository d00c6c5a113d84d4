"""Read and write CSV exports, and load the mandatory minimums lookup from CSV.

An export is a directory of part files, each with a header, so the write is spread across tasks.
Part size is capped because a file with multiline fields can only be read by a single task.
"""

import math
import re
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.csv_lines import (
    field_count,
    is_well_formed,
    strip_carriage_return,
)
from cohortflow.functions.text import count_occurrences, or_blank
from cohortflow.operators.shaping import with_pushdown_barrier
from cohortflow.schemas import TEXT, make_schema
from cohortflow.session import run_concurrently
from cohortflow.sources import files

MINIMUMS_CSV_SCHEMA = make_schema(CRIME=TEXT, MM=TEXT)
DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"

# Escape quotes by doubling them. By default Spark also treats backslash and NUL as special.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

MAX_RECORDS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"
# About 27 MB of custody records, so each read task gets a few whole part files.
DEFAULT_MAX_RECORDS_PER_FILE = 100_000

# Maps Spark error substrings that indicate a malformed file to user-facing messages.
READ_ERROR_MESSAGES = {
    "header does not conform": "has a header that differs from that of the first part",
    "Unescaped quote": "has a stray or unclosed quote",
    "MALFORMED_": "has a record with broken quoting or the wrong number of fields",
}


class BadInputError(ValueError):
    """An input is missing or invalid. Raised before anything is written."""


def raise_bad_input(reason: Column) -> Column:
    """Fail the job with an error that :func:`refusing_broken_files` reports as bad input."""
    return F.raise_error(F.format_string("refused: <<%s>>", reason))


@contextmanager
def refusing_broken_files() -> Iterator[None]:
    """Convert a job failure on a malformed file into a :class:`BadInputError` naming the file.

    The original Spark error is suppressed because it includes the record, which may contain PII.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if bad_input_match := re.search("refused: <<(.*?)>>", message):
            raise BadInputError(bad_input_match[1]) from None
        path_match = re.search(r"error while reading file (\S+)\.\s", message)
        reason = next(
            (
                reason
                for substring, reason in READ_ERROR_MESSAGES.items()
                if substring in message
            ),
            None,
        )
        if path_match and reason:
            raise BadInputError(f"{unquote(path_match[1])} {reason}") from None
        raise


def file_path_column() -> Column:
    """Return each row's source file path, aliased as ``_path``."""
    return F.col("_metadata.file_path").alias("_path")


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for CSV files with a header and possibly multiline quoted fields."""
    return spark.read.schema(schema).options(
        header=True, multiLine=True, **CSV_QUOTE_OPTIONS
    )


def inspect_raw_lines(
    spark: SparkSession, paths: list[str], min_fields: int
) -> DataFrame:
    """Profile files as plain text before CSV parsing, returning one row per ``_path``.

    ``broken`` flags quoting errors that Spark's reader would accept, such as an unclosed quote: a
    line with an odd quote count must open or close a field, and opens and closes must balance.
    ``spanning`` flags multiline fields. ``crlf`` and ``lf`` report the line endings of lines that
    look like complete records. Lines are only counted, so any file can be split across tasks.
    """
    raw_line = F.col("value")
    line = F.col("line")
    has_odd_quotes = F.col("quotes") % 2 == 1
    lines_df = spark.read.text(list(map(files.literal, paths)), lineSep="\n").select(
        file_path_column(),
        strip_carriage_return(raw_line).alias("line"),
        raw_line.endswith("\r").alias("crlf"),
        count_occurrences(raw_line, '"').alias("quotes"),
    )
    opens_field = is_well_formed(line, unclosed=True)
    closes_field = is_well_formed(line, opened=True)
    is_blank = (line != "") & ~line.rlike(r"[^\x00- ]")
    num_fields = F.when(
        F.col("quotes") == 0, count_occurrences(line, ",") + 1
    ).otherwise(field_count(line))
    role = (
        F.when(
            has_odd_quotes,
            F.when(opens_field & closes_field, "either")
            .when(opens_field, "opens")
            .when(closes_field, "closes"),
        )
        .when(num_fields > min_fields, "record")
        .when(is_well_formed(line) & ~is_blank, "short")
        .when(is_well_formed(line, opened=True, unclosed=True), "inside")
    )
    multiline_count = F.count_if(has_odd_quotes) / 2
    multiline_roles = ("opens", "closes", "inside")
    open_count, close_count, inside_count = (
        F.count_if(F.col("role") == name) for name in multiline_roles
    )
    is_unbalanced = (
        F.greatest(
            open_count, close_count, F.ceil(multiline_count), F.sign(inside_count)
        )
        > multiline_count
    )
    is_record = F.col("role") == "record"
    return (
        with_pushdown_barrier(lines_df.withColumn("role", role), "role")
        .groupBy("_path")
        .agg(
            (F.bool_or(F.isnull("role")) | is_unbalanced).alias("broken"),
            F.bool_or(has_odd_quotes | line.contains("\r")).alias("spanning"),
            F.bool_or(F.col("crlf") & is_record).alias("crlf"),
            F.bool_or(~F.col("crlf") & is_record).alias("lf"),
        )
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output :func:`csv_reader` can read back losslessly and in parallel.

    Part files are capped at :data:`DEFAULT_MAX_RECORDS_PER_FILE` rows unless the session sets
    its own limit.
    """
    session_limit = int(df.sparkSession.conf.get(MAX_RECORDS_PER_FILE_SETTING))
    max_records = session_limit if session_limit > 0 else DEFAULT_MAX_RECORDS_PER_FILE
    return df.write.option("maxRecordsPerFile", max_records).options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_QUOTE_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files, failing if a header or value does not match the schema."""
    paths = list(map(files.literal, [path] if isinstance(path, str) else path))
    return (
        csv_reader(spark, schema)
        .options(mode="FAILFAST", enforceSchema=False)
        .csv(paths)
    )


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write to ``<folder>/<name>.csv``, overwriting any previous export, and return the path."""
    path = f"{folder}/{name}.csv"
    csv_writer(df).mode("overwrite").csv(path)
    return path


def write_timestamped_csv(
    dfs_by_prefix: Mapping[str, DataFrame], folder: str, timestamp: int | None = None
) -> dict[str, str]:
    """Write each DataFrame to ``<folder>/<prefix><timestamp>.csv`` and return the paths by prefix.

    The timestamp defaults to the first epoch second from now that no prefix has used. Existing
    exports are never overwritten: passing a timestamp already in use raises ``FileExistsError``.
    """
    spark = next(iter(dfs_by_prefix.values())).sparkSession

    def build_paths(epoch_seconds: int) -> dict[str, str]:
        return {
            prefix: f"{folder}/{prefix}{epoch_seconds}.csv" for prefix in dfs_by_prefix
        }

    def export_exists(epoch_seconds: int) -> bool:
        return any(
            files.exists(spark, path) for path in build_paths(epoch_seconds).values()
        )

    if timestamp is None:
        timestamp = int(time.time())
        while export_exists(timestamp):
            timestamp += 1
    elif export_exists(timestamp):
        raise FileExistsError(f"{folder} already holds an export stamped {timestamp}")
    output_paths = build_paths(timestamp)
    run_concurrently(
        spark,
        *(
            partial(csv_writer(dfs_by_prefix[prefix]).csv, output_paths[prefix])
            for prefix in dfs_by_prefix
        ),
    )
    return output_paths


def read_minimums_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``CRIME, MM`` lookup, rejecting duplicate keys and non-numeric minimums."""
    parsed_minimum = F.col("MM").try_cast("double")
    valid_minimum = F.when(
        F.col("MM").rlike(DECIMAL_PATTERN) & (F.abs(parsed_minimum) < math.inf),
        parsed_minimum,
    )
    minimums_df = read_csv(spark, path, MINIMUMS_CSV_SCHEMA).select(
        or_blank("CRIME").alias("crime"), valid_minimum.alias("mm")
    )
    validation_error = F.when(F.count("*") > 1, "is listed more than once").when(
        F.count("mm") == 0, "has a minimum that is not a number"
    )
    invalid_row = (
        minimums_df.groupBy("crime")
        .agg(validation_error.alias("fault"))
        .dropna()
        .first()
    )
    if invalid_row:
        raise BadInputError(f"{path}: {invalid_row.crime!r} {invalid_row.fault}")
    return minimums_df

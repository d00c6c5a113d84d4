"""Helpers for building small synthetic inputs and asserting on results."""

import csv
import math
import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.operators.cleaning import clean_stays
from cohortflow.plans.statements import render_sql
from cohortflow.schemas import FILE_COLUMNS, RECORDS_SCHEMA, header_name
from cohortflow.sources.tables import TABLE_SCHEMAS

FEED_START = datetime(2021, 3, 1, tzinfo=timezone.utc)


def record(
    admitted: str = "2010-01-11", days: int | None = 100, **columns: object
) -> dict:
    """Build a first-admission record, released ``days`` later or still in custody if None."""
    release_date = (
        "" if days is None else str(date.fromisoformat(admitted) + timedelta(days))
    )
    return {
        "record_id": "r1",
        "source_year": int(admitted[:4]),
        "custody_status": "IN CUSTODY" if days is None else "RELEASED",
        "date_received_original": admitted,
        "date_received_current": admitted,
        "latest_release_date": release_date,
        "conditional_release_date": "1/1/2030",
        "crime1": "THEFT",
        "class1": "D",
        **columns,
    }


def update(
    update_id: int, changed: float, arrived: float | None = None, **columns: object
) -> dict:
    """Build an upsert of an in-custody record, with times given in hours after ``FEED_START``."""
    return {
        **record(days=None),
        "update_id": update_id,
        "op": "upsert",
        "changed_at": FEED_START + timedelta(hours=changed),
        "arrived_at": FEED_START
        + timedelta(hours=changed if arrived is None else arrived),
        **columns,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = RECORDS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_stays(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return clean_stays(make_df(spark, records))


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``output_dir`` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_record_file(
    path: Path,
    rows: Iterable[Mapping],
    columns: Sequence[str] = FILE_COLUMNS,
    ending: str = "\n",
) -> str:
    """Write a CSV that mimics an external export: a blank first header cell, then ``columns``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=ending)
        writer.writerow(["", *map(header_name, columns)])
        writer.writerows(
            [row.get(name) for name in ("record_id", *columns)] for row in rows
        )
    return str(path)


def write_year_files(
    output_dir: Path, rows: Sequence[Mapping], years: Iterable[int]
) -> str:
    """Write one CSV file per year, cycling through three column orders."""
    for year in years:
        columns = random.Random(year % 3).sample(FILE_COLUMNS, len(FILE_COLUMNS))
        year_rows = (row for row in rows if row["source_year"] == year)
        write_record_file(output_dir / f"inmates{year}.csv", year_rows, columns)
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir: str, query: str, records: str = "custody_records") -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference shared relations such as ``stays``."""
    return connect_duckdb(data_dir).sql(render_sql(query, records)).fetchall()


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual = sorted(collect_tuples(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:9]}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, abs_tol=1e-12)
                if both_floats
                else left == right
            )
            assert is_equal, f"{actual_row} is not {expected_row}"


def _normalize_arrow_type(arrow_type: pa.DataType) -> str:
    """Return the type as a string with the session-dependent time zone masked."""
    return re.sub(r"tz=[^]]+", "zoned", str(arrow_type))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(query))
    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_arrow_type, actual.schema.types)) == list(
        map(_normalize_arrow_type, expected.schema.types)
    )
    assert_rows_equal(actual, collect_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Return the executed plan of a collected DataFrame, omitting AQE's initial plan sections."""
    plan_lines, skip_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(re.match(r"[ :+-]*", line)[0])
        if "== Initial Plan ==" in line and skip_indent is None:
            skip_indent = indent
        elif skip_indent is None or indent < skip_indent:
            skip_indent = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Main jobs that build the population model's three input tables from yearly record files."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.conventions import CAP_MONTHS, RETURN_RATE, SNAPSHOT_STEP, YEARS
from cohortflow.operators.cleaning import essential_columns
from cohortflow.operators.model_tables import (
    ModelTables,
    BaseCounts,
    build_model_inputs,
    build_no_return_inputs,
    compute_base_counts,
    build_undiscounted_inputs,
)
from cohortflow.operators.numbering import number_by_key
from cohortflow.operators.quality import latest_filings
from cohortflow.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from cohortflow.session import run_concurrently
from cohortflow.sources.csv_files import (
    BadInputError,
    refusing_broken_files,
    write_timestamped_csv,
)
from cohortflow.sources.receipts import (
    read_commit_marker,
    invalidate_commit_marker,
    write_commit_marker,
)
from cohortflow.sources.saved_files import (
    SAVED_POPULATION_CSV_SCHEMA,
    read_saved_exports,
)
from cohortflow.sources.tables import read_parquet
from cohortflow.sources.yearly_files import DEFAULT_DIALECT, DateDialect, scan_years

log = logging.getLogger(__name__)

TRANSITIONS = make_schema(
    compartment=TEXT,
    outflow_to=TEXT,
    total_population=DOUBLE,
    compartment_duration=INT,
    crime_type=TEXT,
)
PUBLISHED_SCHEMAS = {
    "outflows": make_schema(
        time_step=INT,
        crime_type=TEXT,
        total_population=DOUBLE,
        compartment=TEXT,
        outflow_to=TEXT,
    ),
    "transitions": TRANSITIONS,
    "total_population": SAVED_POPULATION_CSV_SCHEMA,
}
EXPORTED_SCHEMAS = {
    **PUBLISHED_SCHEMAS,
    "outflows": make_schema(
        compartment=TEXT,
        outflow_to=TEXT,
        total_population=LONG,
        time_step=INT,
        crime_type=TEXT,
    ),
}
EXPORT_ORDER = {
    "outflows": ["time_step", "crime_type"],
    "transitions": ["crime_type", "compartment", "outflow_to", "compartment_duration"],
    "total_population": ["crime_type"],
}


@dataclass(frozen=True)
class Assumptions:
    """Model parameters for a run.

    ``rate`` is the fraction of released people who return, ``time_step`` is the month assigned to
    the population snapshot, and ``cap`` is the maximum length of stay in months. With
    ``drop_repeats``, records are deduplicated, keeping the latest filing of each.
    """

    rate: float = RETURN_RATE
    time_step: int = SNAPSHOT_STEP
    cap: int = CAP_MONTHS
    drop_repeats: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.rate < 1:
            raise BadInputError(
                f"the return rate must be at least 0 and below 1, not {self.rate}"
            )
        if self.cap < 1:
            raise BadInputError(f"the cap must be at least one month, not {self.cap}")


DEFAULT_ASSUMPTIONS = Assumptions()


@dataclass(frozen=True)
class RunResult:
    """A job's row counts after each cleaning step, output tables and output paths."""

    funnel: Mapping[str, int]
    tables: ModelTables
    paths: Mapping[str, str]


def _aggregate_records(
    records: DataFrame, assumptions: Assumptions, store: bool = True
) -> tuple[BaseCounts, dict[str, int]]:
    """Compute the base counts, and log and return the row count after each cleaning step."""
    with refusing_broken_files():
        if assumptions.drop_repeats:
            records = latest_filings(essential_columns(records))
        base_counts = compute_base_counts(records, cap=assumptions.cap, store=store)
        row_counts = base_counts.funnel.first().asDict()
    log.info(
        "rows: %s", ", ".join(f"{step} {count}" for step, count in row_counts.items())
    )
    return base_counts, row_counts


def _validate_tag(tag: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", tag):
        raise BadInputError(
            f"a run tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
        )
    return tag


def _tagged_paths(destination: str, tag: str) -> dict[str, str]:
    return {
        name: f"{destination}/{name}/tag={_validate_tag(tag)}"
        for name in ModelTables._fields
    }


def _manifest_path(destination: str, tag: str) -> str:
    return f"{destination}/_runs/{_validate_tag(tag)}.json"


def write_published(
    tables: ModelTables, destination: str, tag: str, metadata: Mapping[str, object]
) -> dict[str, str]:
    """Write each table as Parquet to ``<destination>/<table>/tag=<tag>`` and return the paths.

    Only this tag's partitions are overwritten, even if a table is empty. The three writes commit
    independently, so the tag is considered published only once the run's ``metadata`` has been
    written to the commit marker ``<destination>/_runs/<tag>.json``.
    """
    spark = tables.outflows.sparkSession
    paths = _tagged_paths(destination, tag)

    def write_table(name: str, table: DataFrame) -> None:
        table.to(PUBLISHED_SCHEMAS[name]).write.mode("overwrite").parquet(paths[name])

    invalidate_commit_marker(spark, _manifest_path(destination, tag))
    run_concurrently(
        spark,
        *(
            partial(write_table, name, table)
            for name, table in tables._asdict().items()
        ),
    )
    write_commit_marker(spark, _manifest_path(destination, tag), metadata)
    return paths


def read_run_metadata(spark: SparkSession, destination: str, tag: str) -> dict:
    """Return a tagged run's years, assumptions and row counts. Raise if it did not finish."""
    metadata = read_commit_marker(spark, _manifest_path(destination, tag))
    if metadata is None:
        raise BadInputError(f"{destination} holds no finished run tagged {tag}")
    return metadata


def read_published(spark: SparkSession, destination: str, tag: str) -> ModelTables:
    """Read the tables published under a tag. Raise if the run did not finish."""
    read_run_metadata(spark, destination, tag)
    paths = _tagged_paths(destination, tag)
    return ModelTables(
        **{
            name: read_parquet(spark, paths[name], PUBLISHED_SCHEMAS[name])
            for name in paths
        }
    )


def publish_model_inputs(
    spark: SparkSession,
    input_folder: str,
    destination: str,
    tag: str,
    years: Sequence[int] = YEARS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    dialect: DateDialect = DEFAULT_DIALECT,
) -> RunResult:
    """Build the model tables from the yearly files and publish them under a run tag.

    An invalid tag, a missing year or column, or a malformed file fails before anything is written.
    """
    tag = _validate_tag(tag)
    base_counts, row_counts = _aggregate_records(
        scan_years(spark, input_folder, years, dialect), assumptions
    )
    tables = build_model_inputs(base_counts, assumptions.rate, assumptions.time_step)
    metadata = {
        "years": list(years),
        **asdict(assumptions),
        **asdict(dialect),
        **row_counts,
    }
    return RunResult(
        row_counts, tables, write_published(tables, destination, tag, metadata)
    )


def write_exports(
    tables: ModelTables,
    folder: str,
    stamp: int | None = None,
    row_numbers: bool = False,
) -> dict[str, str]:
    """Export the tables, sorted by key, as ``<table><epoch seconds>.csv`` and return the paths.

    ``row_numbers`` prepends a zero-based index column, for readers that expect one.
    """

    def sort_table(table: DataFrame, keys: list[str]) -> DataFrame:
        return (
            number_by_key(table, keys).orderBy("row_no")
            if row_numbers
            else table.orderBy(keys)
        )

    sorted_tables = {
        name: sort_table(table, EXPORT_ORDER[name])
        for name, table in tables._asdict().items()
    }
    return write_timestamped_csv(sorted_tables, folder, stamp)


def read_exports(spark: SparkSession, paths: Mapping[str, str]) -> ModelTables:
    """Read the tables from the paths returned by an export job, dropping any row numbers."""
    return ModelTables(
        **{
            name: read_saved_exports(spark, [paths[name]], schema).select(schema.names)
            for name, schema in EXPORTED_SCHEMAS.items()
        }
    )


def export_model_inputs(
    spark: SparkSession,
    input_folder: str,
    destination: str,
    years: Sequence[int] = YEARS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    dialect: DateDialect = DEFAULT_DIALECT,
    *,
    save: bool = True,
    stamp: int | None = None,
    row_numbers: bool = False,
) -> RunResult:
    """Export the model tables as timestamped CSV files, with undiscounted outflows.

    ``save=False`` is a dry run: the input is validated and counted, but nothing is written.
    """
    records = scan_years(spark, input_folder, years, dialect)
    base_counts, row_counts = _aggregate_records(records, assumptions, store=save)
    tables = build_undiscounted_inputs(
        base_counts, assumptions.rate, assumptions.time_step
    )
    paths = write_exports(tables, destination, stamp, row_numbers) if save else {}
    return RunResult(row_counts, tables, paths)


def export_no_return_inputs(
    spark: SparkSession,
    input_folder: str,
    destination: str,
    years: Sequence[int] = YEARS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    dialect: DateDialect = DEFAULT_DIALECT,
    *,
    save: bool = True,
    stamp: int | None = None,
    row_numbers: bool = False,
) -> RunResult:
    """Export the tables like :func:`export_model_inputs`, assuming no returns to prison."""
    records = scan_years(spark, input_folder, years, dialect)
    base_counts, row_counts = _aggregate_records(records, assumptions, store=save)
    tables = build_no_return_inputs(base_counts, assumptions.time_step)
    paths = write_exports(tables, destination, stamp, row_numbers) if save else {}
    return RunResult(row_counts, tables, paths)

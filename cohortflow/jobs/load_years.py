"""Incremental, resumable load of yearly files into the stays table.

``<destination>/stays`` is Parquet partitioned by ``source_year``, so each year can be read or
overwritten independently. A manifest, ``<destination>/loaded/<year>.json``, is written once a year
is fully loaded and identifies its input by size and modification time. A year is reloaded if it
has no manifest, or if its input file or the date formats have changed.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.cleaning import (
    add_derived_columns,
    is_valid_stay,
    select_stay_columns,
)
from cohortflow.operators.shaping import create_literal_df
from cohortflow.schemas import STAYS_SCHEMA
from cohortflow.sources import files
from cohortflow.sources.csv_files import BadInputError, refusing_broken_files
from cohortflow.sources.receipts import (
    read_commit_marker,
    invalidate_commit_marker,
    write_commit_marker,
)
from cohortflow.sources.yearly_files import (
    DEFAULT_DIALECT,
    DateDialect,
    scan_years,
    extract_year_from_path,
    get_year_path,
    list_available_years,
)

log = logging.getLogger(__name__)


def _manifest_path(destination: str, year: int) -> str:
    return f"{destination}/loaded/{year}.json"


def read_manifests(spark: SparkSession, destination: str) -> dict[int, dict]:
    """Return the manifests of all fully loaded years, keyed by year."""
    entries = files.glob_entries(spark, destination, "loaded/*.json")
    manifests = (read_commit_marker(spark, entry.path) for entry in entries)
    return {manifest["source_year"]: manifest for manifest in manifests if manifest}


def _get_input_signatures(spark: SparkSession, input_dir: str) -> dict[int, str]:
    """Return each year's file count, total size and latest mtime, without opening any files."""
    years = list_available_years(spark, input_dir)
    paths = [files.literal(get_year_path(input_dir, year)) for year in years]
    signature = F.format_string(
        "%d files, %d bytes, changed at %d",
        F.count("*"),
        F.sum("length"),
        F.unix_millis(F.max("modificationTime")),
    )
    listing = spark.read.format("binaryFile").load(paths)
    signatures = dict(
        listing.groupBy(extract_year_from_path("path")).agg(signature).collect()
    )
    return {year: signatures.get(year, "empty") for year in years}


def _overwrite_year_partitions(
    records: DataFrame, years: Sequence[int], table_path: str
) -> dict[int, int]:
    """Overwrite the partitions for ``years`` in one pass and return input row counts by year."""
    observation = Observation()
    counters = [
        F.count_if((F.col("source_year") == year) & condition).alias(f"{name} {year}")
        for name, condition in (("rows", F.lit(True)), ("stays", is_valid_stay()))
        for year in years
    ]
    stays = select_stay_columns(
        add_derived_columns(records)
        .observe(observation, *counters)
        .where(is_valid_stay())
    )
    writer = stays.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source_year").parquet(table_path)

    counts = observation.get
    # Dynamic partition overwrite skips years with no rows, so clear their stale data here.
    empty_df = stays.limit(0).drop("source_year")
    for year in years:
        if not counts[f"stays {year}"]:
            empty_df.write.mode("overwrite").parquet(f"{table_path}/source_year={year}")
    return {year: counts[f"rows {year}"] for year in years}


def load_years(
    spark: SparkSession,
    input_dir: str,
    destination: str,
    years_per_commit: int = 12,
    dialect: DateDialect = DEFAULT_DIALECT,
) -> list[int]:
    """Load new, changed and partially written years from ``input_dir`` and return those years.

    Each Spark job loads a batch of up to ``years_per_commit`` years, so an interruption loses at
    most one batch. A malformed file aborts the load and leaves its year's existing data unchanged.
    """
    manifests = read_manifests(spark, destination)
    format_suffix = f", dates as {' or '.join(dialect.date_formats)}"
    signatures = {
        year: signature + format_suffix
        for year, signature in _get_input_signatures(spark, input_dir).items()
    }
    pending_years = [
        year
        for year, signature in signatures.items()
        if year not in manifests or manifests[year]["delivery"] != signature
    ]
    for start in range(0, len(pending_years), years_per_commit):
        batch_years = pending_years[start : start + years_per_commit]
        records = scan_years(spark, input_dir, batch_years, dialect)
        for year in manifests.keys() & batch_years:
            invalidate_commit_marker(spark, _manifest_path(destination, year))
        try:
            with refusing_broken_files():
                rows_read = _overwrite_year_partitions(
                    records, batch_years, f"{destination}/stays"
                )
        except BadInputError:
            for year in manifests.keys() & batch_years:
                write_commit_marker(
                    spark, _manifest_path(destination, year), manifests[year]
                )
            raise
        for year, row_count in rows_read.items():
            manifest = {
                "source_year": year,
                "rows_read": row_count,
                "delivery": signatures[year],
            }
            write_commit_marker(spark, _manifest_path(destination, year), manifest)
            log.info("loaded %d rows of %d", row_count, year)
    return pending_years


def _read_year_partitions(
    spark: SparkSession, destination: str, years: Iterable[int]
) -> DataFrame:
    table_path = f"{destination}/stays"
    paths = [files.literal(f"{table_path}/source_year={year}") for year in years]
    reader = spark.read.schema(STAYS_SCHEMA)
    return (
        (reader.option("basePath", table_path) if paths else reader)
        .parquet(*paths)
        .to(STAYS_SCHEMA)
    )


def read_loaded_stays(spark: SparkSession, destination: str) -> DataFrame:
    """Read the stays for all fully loaded years."""
    return _read_year_partitions(spark, destination, read_manifests(spark, destination))


def summarize_loaded_years(spark: SparkSession, destination: str) -> DataFrame:
    """Return rows read, stored stays, distinct offences and total days for each loaded year."""
    manifests = read_manifests(spark, destination)
    rows_read = [(year, manifest["rows_read"]) for year, manifest in manifests.items()]
    years_df = create_literal_df(spark, rows_read, "source_year int, rows_read bigint")
    totals_df = (
        _read_year_partitions(spark, destination, manifests)
        .groupBy("source_year")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("crime_type").alias("offences"),
            F.sum("los_days").alias("total_days"),
        )
    )
    return years_df.join(totals_df, "source_year", "left").fillna(0)

"""Read and write a directory of Parquet tables, each stored as ``<name>.parquet``.

Schemas are declared explicitly, so query planning does not read file footers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortflow import schemas
from cohortflow.operators.cleaning import clean_stays
from cohortflow.session import run_concurrently
from cohortflow.sources import files

TABLE_SCHEMAS = {
    "custody_records": schemas.RECORDS_SCHEMA,
    "record_updates": schemas.UPDATES_SCHEMA,
    "record_lines": schemas.RECORD_LINES_SCHEMA,
    "offence_minimums": schemas.MINIMUMS_SCHEMA,
    "saved_admissions": schemas.SAVED_ADMISSIONS_SCHEMA,
    "saved_populations": schemas.SAVED_POPULATIONS_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with the given schema."""
    return spark.read.schema(schema).parquet(files.literal(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS`, stored as either a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw custody records for all years."""
    return read_table(spark, data_dir, "custody_records")


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the custody records and clean them into stays."""
    return clean_stays(read_records(spark, data_dir))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed for the custody records."""
    return read_table(spark, data_dir, "record_updates")


def read_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mandatory minimum, in years, for each offence key."""
    return read_table(spark, data_dir, "offence_minimums")


def write_new_tables(destination: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``<destination>/<name>.parquet``, which must not exist; read it back."""
    spark = next(iter(tables.values())).sparkSession
    paths = {name: f"{destination}/{name}.parquet" for name in tables}
    run_concurrently(
        spark, *(partial(tables[name].write.parquet, paths[name]) for name in tables)
    )
    return {
        name: read_parquet(spark, paths[name], tables[name].schema) for name in tables
    }

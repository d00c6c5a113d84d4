"""Read ``<prefix><timestamp>.csv`` exports from earlier runs. The timestamp is the ``export_id``.

An export is a single CSV file or a directory of part files. A model table may start with a
pandas-style index column of row numbers, which may have any name or be unnamed.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortflow.functions.text import ColumnOrName, or_blank
from cohortflow.schemas import INT, LONG, SAVED_POPULATIONS_SCHEMA, TEXT, make_schema
from cohortflow.sources import files
from cohortflow.sources.csv_files import csv_reader, file_path_column, read_csv

SAVED_ADMISSIONS_CSV_SCHEMA = make_schema(moNo=INT, crime=TEXT, moBin=LONG)
SAVED_POPULATION_CSV_SCHEMA = make_schema(
    compartment=TEXT, total_population=LONG, time_step=INT, crime_type=TEXT
)


def _has_row_numbers(spark: SparkSession, path: str, schema: StructType) -> bool:
    first_file = next(files.iter_data_files(spark, path), None)
    header = (
        next(csv.reader([files.read_first_line(spark, first_file.path)]))
        if first_file
        else []
    )
    return header[1:] == schema.names


def read_saved_exports(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read exports with their source ``_path``, a nullable ``row_no`` and ``schema``'s columns."""
    indexed_paths = {path for path in paths if _has_row_numbers(spark, path, schema)}
    unindexed_df = read_csv(
        spark, [path for path in paths if path not in indexed_paths], schema
    )
    exports_df = unindexed_df.select(
        file_path_column(), F.lit(None).cast(LONG).alias("row_no"), "*"
    )
    if not indexed_paths:
        return exports_df
    reader = csv_reader(spark, StructType([StructField("row_no", LONG), *schema]))
    indexed_df = reader.csv(sorted(map(files.literal, indexed_paths)), mode="FAILFAST")
    return exports_df.unionByName(indexed_df.select(file_path_column(), "*"))


def _timestamped_path_pattern(prefix: str) -> str:
    return rf"/{re.escape(prefix)}(-?\d+)\.csv"


def _list_export_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    csv_paths = (entry.path for entry in files.glob_entries(spark, folder, "*.csv"))
    return [
        path
        for path in csv_paths
        if re.search(f"{_timestamped_path_pattern(prefix)}$", path)
    ]


def _extract_export_id(path: ColumnOrName, prefix: str) -> Column:
    return F.regexp_extract(
        path, f"{_timestamped_path_pattern(prefix)}(?:/[^/]+)?$", 1
    ).cast("long")


def read_saved_admissions(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read a directory's monthly admissions exports into the ``saved_admissions`` schema."""
    return read_csv(
        spark, _list_export_paths(spark, folder, prefix), SAVED_ADMISSIONS_CSV_SCHEMA
    ).select(
        _extract_export_id(file_path_column(), prefix).alias("export_id"),
        F.col("moNo").alias("mo_no"),
        or_blank("crime").alias("crime"),
        F.col("moBin").alias("mo_bin"),
    )


def read_saved_populations(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read a directory's population snapshots into the ``saved_populations`` schema.

    Snapshots without an index column get zero-based row numbers, ordered by offence.
    """
    row_number_window = Window.partitionBy("export_id", "row_no").orderBy("crime_type")
    default_row_no = F.row_number().over(row_number_window) - 1
    return (
        read_saved_exports(
            spark,
            _list_export_paths(spark, folder, prefix),
            SAVED_POPULATION_CSV_SCHEMA,
        )
        .fillna("")
        .withColumn("export_id", _extract_export_id("_path", prefix))
        .withColumn("row_no", F.coalesce("row_no", default_row_no))
        .select(SAVED_POPULATIONS_SCHEMA.names)
    )

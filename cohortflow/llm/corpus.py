"""Corpus table schemas and helpers for reading, deduplicating and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import materialize
from cohortflow.sources import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.literal(f"{data_dir}/{name}.parquet")
    )


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of a DataFrame, quoting names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*get_columns(df)).alias("row")


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those in ``extra_columns``."""
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, used to choose the number of shuffle buckets."""
    return documents.select(F.sum(F.octet_length("text"))).first()[0] or 0


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose results reference documents by id.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    with the maximum ``content_col`` value is kept. Only the ids are shuffled to detect duplicates.
    """
    valid_df = df.where(F.col(key).isNotNull())
    duplicate_ids = valid_df.groupBy(key).count().where(F.col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = materialize(duplicate_ids)
    packed_df = valid_df.select(key, pack_row(valid_df))
    max_row = F.max_by(
        "row", F.struct(F.col("row")[content_col], F.to_json("row"))
    ).alias("row")
    deduplicated_df = (
        skew_aware_join(packed_df, duplicate_ids, [key], "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return unpack_row(
        skew_aware_join(packed_df, duplicate_ids, [key], "left_anti").unionByName(
            deduplicated_df
        )
    )


def exclude_doc_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``doc_id``, preserving all columns."""
    packed_df = documents.select("doc_id", pack_row(documents))
    excluded_ids = materialize(excluded_df.select("doc_id"))
    return unpack_row(skew_aware_join(packed_df, excluded_ids, ["doc_id"], "left_anti"))

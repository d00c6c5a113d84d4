"""Helpers for building small synthetic corpora and the edge cases every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "naïve 😀\x00 end",
    "x" * 50_000,
]


def make_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return make_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df_from_tuples(spark, "doc_id long, text string", rows)


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None], *colliding_names: str
) -> DataFrame:
    """Build documents with a duplicate row, an empty-text duplicate id, a null id and extra columns."""
    first_doc = next((doc_id, text) for doc_id, text in texts.items() if text)
    rows = [*texts.items(), first_doc, (first_doc[0], ""), (None, first_doc[1])]
    extra_cols = (
        F.lit("extra").alias(name) for name in ("row", "count", "a.b", *colliding_names)
    )
    return make_documents(spark, random.Random(0).sample(rows, len(rows))).select(
        "*", *extra_cols
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(count)
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))

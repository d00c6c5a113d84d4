"""Small helpers that reshape rows without a shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def make_struct(**values: object) -> Column:
    """Build a struct from the given fields, treating non-column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def explode_structs(*structs: Column) -> Column:
    """Expand each input row into one output row per struct. Use inside a ``select``."""
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    struct_type = f"struct<{schema}>"
    literals = F.array(*(F.struct(*map(F.lit, row)).cast(struct_type) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(f"array<{struct_type}>"))
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns``, moving them to the end of the schema.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse the same text many times per row. It does not push filters
    through generator output, so a single-row generator acts as a barrier. Predicate pushdown
    and column pruning still apply to the other columns.
    """
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")

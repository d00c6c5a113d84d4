"""Global row numbers and running totals that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import ColumnOrName
from cohortflow.session import materialize

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
POSITION_BITS = 33


def _partition_offset(
    materialized_df: DataFrame, partition_id: Column, amount: Column
) -> Column:
    """Sum ``amount`` over preceding partitions. Collects one total per partition to the driver."""
    totals = dict(materialized_df.groupBy(partition_id).agg(F.sum(amount)).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return F.expr(f"array({offsets})")[partition_id]


def number_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a zero-based row number column, ordered by ``keys``.

    Each range partition numbers its own rows, offset by the row count of preceding partitions.
    Range bounds are sampled, so the sorted data is materialized to keep them stable across retries.
    """
    sorted_df = materialize(
        df.orderBy(*keys).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", POSITION_BITS).cast("int")
    row_number = F.col("_id") % (1 << POSITION_BITS) + _partition_offset(
        sorted_df, partition_id, F.lit(1)
    )
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_running_total(
    df: DataFrame, keys: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add a running total of the integer ``amount``, excluding the current row.

    Rows are ordered by ``keys``, which must be unique.
    """
    partitioned_df = df.repartitionByRange(*keys).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = F.sum(amount).over(running_window) - amount
    offset = _partition_offset(materialized_df, F.col("_range"), amount)
    return materialized_df.withColumn(output_col, offset + local_total).drop("_range")

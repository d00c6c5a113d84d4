"""Operations on integer-indexed series: running totals, gap filling and open span counts.

These DataFrames have one row per group and step, so the series length bounds each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.operators.shaping import explode_structs, make_struct

Bound = Column | int | None


def cumulative_window(group_cols: Sequence[str], step_col: str) -> WindowSpec:
    """Return a window from each group's first step to the current row."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def reverse_cumulative_window(group_cols: Sequence[str], step_col: str) -> WindowSpec:
    """Return a window from the current row to each group's last step.

    Sorts in descending order because Spark evaluates a growing window frame incrementally but
    recomputes a shrinking one for every row.
    """
    return (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(step_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_step_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    first: Bound = None,
    last: Bound = None,
    filler: int | None = 0,
) -> DataFrame:
    """Add missing rows so that each group has every step from ``first`` to ``last``.

    New rows have ``filler`` in all other columns. Omitted bounds default to the group's minimum
    and maximum step; all input steps must be within the bounds. Each row is exploded up to the
    next row's step, which avoids joining to a full grid and preserves partitioning by group.
    """
    window = Window.partitionBy(*group_cols).orderBy(step_col)
    current_step = F.col(step_col)
    start = current_step if first is None else F.lit(first)
    stop = current_step if last is None else F.lit(last)
    ranges = df.select(
        "*",
        F.when(F.lag(current_step).over(window).isNull(), start)
        .otherwise(current_step)
        .alias("_start"),
        F.coalesce(F.lead(current_step).over(window) - 1, stop).alias("_stop"),
    )
    value_cols = [
        F.when(F.col("_step") == current_step, F.col(name))
        .otherwise(filler)
        .alias(name)
        for name in df.columns
        if name != step_col and name not in group_cols
    ]
    exploded = ranges.withColumn("_step", F.explode(F.sequence("_start", "_stop")))
    return exploded.select(*group_cols, F.col("_step").alias(step_col), *value_cols)


def forward_fill(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], step_col: str
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value in the group."""
    window = cumulative_window(group_cols, step_col)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def count_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    last: int,
    marked: Column | None = None,
) -> DataFrame:
    """Count spans per group and step up to ``last``. Requires ``span_start <= span_end``.

    ``starts`` and ``ends`` count the spans that start and end in the step, ``marked_ends`` the
    ending spans that satisfy ``marked``, and ``still_open`` those that continue past the step.
    Each span emits two events regardless of length; a running total covers the steps in between.
    """
    is_marked = 0 if marked is None else marked.cast("int")
    events = spans.select(
        *group_cols,
        explode_structs(
            make_struct(
                **{step_col: F.col("span_start")}, starts=1, ends=0, marked_ends=0
            ),
            make_struct(
                **{step_col: F.col("span_end")}, starts=0, ends=1, marked_ends=is_marked
            ),
        ),
    )
    event_counts = (
        events.where(F.col(step_col) <= last)
        .groupBy(*group_cols, step_col)
        .agg(*(F.sum(name).alias(name) for name in ("starts", "ends", "marked_ends")))
    )
    open_count = F.sum(F.col("starts") - F.col("ends")).over(
        cumulative_window(group_cols, step_col)
    )
    return fill_step_gaps(event_counts, group_cols, step_col, last=last).withColumn(
        "still_open", open_count
    )


def with_cumulative_weights(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the inclusive cumulative weight (``reached``) and the group's ``total`` weight."""
    group_window = cumulative_window(group_cols, value_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reached": F.sum(weight_col).over(cumulative_window(group_cols, value_col)),
            "total": F.sum(weight_col).over(group_window),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`with_cumulative_weights`."""
    meets_threshold = (F.col("reached") > 0) & (
        F.col("reached") * 100 >= F.col("total") * percent
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))

"""Raking (iterative proportional fitting) of all stays to the marginal totals of recent intake."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import RECENT_YEARS
from cohortflow.functions.text import or_blank
from cohortflow.session import materialize

# Limit cardinality: each value of a margin has one factor, and all factors are held in memory.
MAX_MARGIN_VALUES = 100_000


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _encode_margins(
    cells: DataFrame, margins: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Encode each margin as a zero-based ``<margin>_code``; return the cells and cardinalities."""
    encoded, cardinalities = cells, {}
    for margin in margins:
        values = sorted(
            value for value, in cells.select(margin).distinct().take(MAX_MARGIN_VALUES)
        )
        if len(values) == MAX_MARGIN_VALUES:
            raise ValueError(f"{margin} has too many values to serve as a margin")
        indexed_values = F.posexplode(_array_literal(values, "string")).alias(
            f"{margin}_code", margin
        )
        encoded = encoded.join(
            F.broadcast(cells.sparkSession.range(1).select(indexed_values)), margin
        )
        cardinalities[f"{margin}_code"] = len(values)
    return materialize(encoded), cardinalities


def _cell_weight(factors: Mapping[str, list[float]]) -> Column:
    return math.prod(
        _array_literal(values, "double")[F.col(code_col)]
        for code_col, values in factors.items()
    )


def reweight_stays(
    stays: DataFrame,
    margins: Sequence[str] = ("crime_class", "sex", "county"),
    years: range = RECENT_YEARS,
    num_iterations: int = 20,
) -> DataFrame:
    """Compute a per-stay weight for each cell of ``margins`` to match the intake of ``years``.

    Each iteration scales the weights to each margin's totals in turn. A cell's weight is the
    product of one factor per margin, so stays are counted only once, and each adjustment is a single
    aggregation over the materialized cells that returns one number per margin value.
    """
    is_recent = F.year("admitted").between(years[0], years[-1])
    counts = stays.groupBy(*(or_blank(name).alias(name) for name in margins)).agg(
        F.count("*").alias("stays"), F.count_if(is_recent).alias("recent")
    )
    cells, cardinalities = _encode_margins(materialize(counts), margins)
    factors = {
        code_col: [1.0] * cardinality for code_col, cardinality in cardinalities.items()
    }
    for code_col in list(factors) * num_iterations:
        weighted_total = F.sum(F.col("stays") * _cell_weight(factors))
        adjustments = cells.groupBy(code_col).agg(
            F.zeroifnull(F.try_divide(F.sum("recent"), weighted_total))
        )
        for code, adjustment in adjustments.collect():
            factors[code_col][code] *= adjustment
    return cells.select(*margins, "stays", _cell_weight(factors).alias("weight"))

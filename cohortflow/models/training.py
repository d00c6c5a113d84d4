"""Shared model helpers: the train/test split, linear scores and shrinkage towards a prior."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a stay is in the test set: admitted on the 5th, 10th, ... of a month.

    The split is deterministic and assigns all duplicates of a record to the same set.
    """
    return F.day("admitted") % 5 == 0


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the named columns."""
    return F.expr(
        " + ".join(f"{weight:.17e}D * {name}" for name, weight in zip(columns, weights))
    )


def shrunk_share(
    count: Column, total: Column, prior: Column | float, strength: float
) -> Column:
    """Shrink ``count / total`` towards ``prior``, weighted as ``strength`` pseudo-observations."""
    return (F.zeroifnull(count) + prior * strength) / (F.zeroifnull(total) + strength)

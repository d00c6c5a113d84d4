"""Skew-aware lookup joins and group aggregates for data with hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.sketches import approx_frequent_values

BROADCAST_LIMIT_SETTING = "spark.cohortflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

HOT_KEY_MIN_SHARE = 0.001
MAX_SALTS = 4096


class JoinProfile(NamedTuple):
    """Join statistics: the lookup table's size in bytes and the ``xxhash64`` of each hot key."""

    size: int
    hot_keys: Sequence[int]


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate size estimate: 8 bytes per cell plus string, binary and nested data."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"nvl(octet_length(`{name}`), 0)")
        elif "<" in dtype:
            size_exprs.append(f"nvl(octet_length(to_json(`{name}`)), 0)")
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def _has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return whether a row's key is hot; at most about ``1 / HOT_KEY_MIN_SHARE`` keys qualify."""
    key_hash = F.xxhash64(*on)
    hot_keys = approx_frequent_values(
        rows.select(key_hash.alias("key")), "key", HOT_KEY_MIN_SHARE
    ).collect()
    return key_hash.isin([row.key for row in hot_keys])


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    profile: JoinProfile | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key; ``how`` is inner or a left join type.

    ``lookup_df`` is scanned first to estimate its size, so it should be cheap to read twice: a
    stored or materialized table. Up to ``spark.cohortflow.broadcastBytes`` it is broadcast and
    ``rows`` is not shuffled. Above that, both sides are shuffled and hot keys are salted. Streams
    are not salted, as their keys cannot be counted in advance. Passing a ``profile`` skips both the
    size estimate and hot key detection.
    """
    broadcast_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    lookup_bytes = (
        profile.size if profile else lookup_df.select(total_bytes(lookup_df)).first()[0]
    )
    if lookup_bytes <= broadcast_limit:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    if rows.isStreaming:
        return rows.join(lookup_df, list(on), how)
    is_hot = (
        F.xxhash64(*on).isin(list(profile.hot_keys))
        if profile
        else _has_hot_key(rows, on)
    )
    return _salted_join(rows, lookup_df, on, how, is_hot)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Salt hot keys to spread them across tasks, replicating only those keys on the lookup side.

    The salt comes from the input partition ID: unlike a row hash it separates duplicate rows, and
    unlike a random number it is stable across task retries.
    """
    num_salts = min(
        MAX_SALTS, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    left_df = rows.withColumn("_salt", row_salt)
    right_df = lookup_df.withColumn("_salt", exploded_salts)
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def with_group_totals(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to materialized ``rows``, whose ``key`` must not be null.

    Regular keys use a window, which takes one shuffle. A hot key would overload a single task, so
    those few use ``groupBy`` with map-side aggregation and are joined back with a broadcast.
    """
    is_hot = _has_hot_key(rows, [key])
    key_window = Window.partitionBy(key)
    regular_df = rows.where(~is_hot)
    hot_df = rows.where(is_hot)
    windowed_df = regular_df.withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    hot_totals_df = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return windowed_df.unionByName(hot_df.join(F.broadcast(hot_totals_df), key))

"""Tests for generic operators: joins, numbering, series, connected components and edit distance."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import series
from cohortflow.operators.components import connected_components
from cohortflow.operators.edit_distance import join_within_edits
from cohortflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    skew_aware_join,
    with_group_totals,
)
from cohortflow.operators.numbering import number_by_key, with_running_total
from cohortflow.operators.shaping import create_literal_df
from cohortflow.session import Scratch
from cohortflow.sources import files
from tests.brute_force import components, edit_distance
from tests.support import assert_rows_equal, settings, collect_tuples

NO_BROADCAST = {BROADCAST_LIMIT_SETTING: "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id"))
    skewed_df = spark.range(6000, numPartitions=16).select(key.alias("key"))
    return skewed_df, spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_skew_aware_join_matches_plain_join_with_and_without_broadcast(
    spark, skewed, how, limit
):
    skewed_df, lookup_df = skewed
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert_rows_equal(
            skew_aware_join(skewed_df, lookup_df, ["key"], how),
            collect_tuples(skewed_df.join(lookup_df, "key", how)),
        )


def test_hot_key_is_spread_across_partitions_without_broadcast(spark, skewed):
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        joined_df = skew_aware_join(*skewed, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_ids = [
            partition_id
            for key, _, partition_id in collect_tuples(joined_df)
            if key == 0
        ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_group_totals_are_exact_and_keep_hot_key_spread_across_partitions(spark):
    df = spark.range(6000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 4) key"
    )
    ids_by_key = defaultdict(list)
    for row_id, key in collect_tuples(df):
        ids_by_key[key].append(row_id)
    result_df = with_group_totals(df, "key", first=F.min("id"), size=F.count("*"))
    assert_rows_equal(
        result_df,
        [(n, key, min(ids), len(ids)) for key, ids in ids_by_key.items() for n in ids],
    )
    partition_ids = [
        partition_id
        for key, partition_id in collect_tuples(
            result_df.select("key", F.spark_partition_id())
        )
        if key < 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 8


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS key")
    with settings(spark, NO_COALESCING):
        numbered_df = number_by_key(df, [F.desc("key")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(numbered_df, [(key, 999 - key) for key in range(1000)])


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS key")
    with settings(spark, NO_COALESCING):
        totals_df = with_running_total(df, ["key"], F.col("key") * 10**7, "before")
    assert_rows_equal(
        totals_df, [(key, sum(range(key)) * 10**7) for key in range(1000)]
    )


def test_scratch_tables_are_counted_on_write_and_deleted_on_exit(spark):
    with Scratch() as scratch:
        stored_df, count = scratch.keep_counted(spark.range(7))
        assert (
            count,
            scratch.keep_counted(stored_df.where("id < 0").distinct())[1],
        ) == (7, 0)
        part_file = stored_df.inputFiles()[0]
        assert files.exists(spark, part_file)
    assert not files.exists(spark, part_file)


def test_graph_with_only_a_self_loop_has_no_components(spark):
    assert_rows_equal(
        connected_components(create_literal_df(spark, [(1, 1)], "a int, b int")), []
    )


def test_series_are_gap_filled_and_forward_filled_per_group(spark):
    counts_df = create_literal_df(
        spark, [("a", 2, 5), ("a", 4, 6), ("b", 3, 7)], "k string, t int, n int"
    )
    gap_filled_df = series.fill_step_gaps(
        counts_df, ["k"], "t", first=2, last=5, filler=None
    )
    forward_filled_df = series.forward_fill(gap_filled_df, ["n"], ["k"], "t").orderBy(
        "k", "t"
    )
    assert [n for *_, n in collect_tuples(forward_filled_df)] == [
        5,
        5,
        6,
        6,
        None,
        7,
        7,
        7,
    ]
    default_bounds_df = series.fill_step_gaps(counts_df, ["k"], "t")
    assert_rows_equal(
        default_bounds_df, [("a", 2, 5), ("a", 3, 0), ("a", 4, 6), ("b", 3, 7)]
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_connected_components_of_chain_star_and_random_graphs(spark, joins):
    rng = random.Random(3)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(500)]
    edges += [(f"ray{i}", "star") for i in range(500)]
    edges += [("nul\x00a", "left"), ("nul\x00b", "right")]
    edges += [tuple(map(str, rng.sample(range(600), 2))) for _ in range(330)]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges, ("loop", "loop")))))
    )
    nodes_by_label = defaultdict(set)
    with settings(spark, joins):
        for node, label in collect_tuples(connected_components(edges_df)):
            nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == components(edges)
    assert all(label in nodes for label, nodes in nodes_by_label.items())


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        sorted({"".join(rng.choices("aé😀", k=rng.randrange(10))) for _ in range(250)})
        for _ in range(2)
    )
    pairs = [(a, b, edit_distance(a, b)) for a, b in itertools.product(left, right)]
    input_dfs = (
        spark.createDataFrame(pa.table({name: values}))
        for name, values in (("a", left), ("b", right))
    )
    result_df = join_within_edits(*input_dfs, "a", "b", max_edits)
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= max_edits])

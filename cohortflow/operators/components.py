"""Connected components by iterative graph contraction, supporting paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import (
    HOT_KEY_MIN_SHARE,
    JoinProfile,
    skew_aware_join,
    total_bytes,
    with_group_totals,
)
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.session import Scratch, materialize


def relabel(
    df: DataFrame, column: str, labels_df: DataFrame, profile: JoinProfile | None = None
) -> DataFrame:
    """Map ``column`` through a materialized ``(node, label)`` table, keeping unmatched values."""
    lookup_df = labels_df.select("node", "label").toDF(column, "_label")
    joined_df = skew_aware_join(df, lookup_df, [column], "left", profile)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def build_edges_from_shared_keys(memberships_df: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` linking nodes sharing a key in a materialized ``(key, node)`` table.

    Each node is linked to its key's smallest node, so a key with n nodes produces n - 1 edges.
    """
    with_min_node_df = with_group_totals(memberships_df, "key", a=F.min("node"))
    return with_min_node_df.select("a", F.col("node").alias("b")).where("a <> b")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_df = edges_df.where(F.col("a") != F.col("b"))
    return non_loop_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _compute_contraction_labels(
    edges_df: DataFrame, edge_count: int, scratch: Scratch
) -> tuple[DataFrame, JoinProfile]:
    """Return ``(node, label)``, where the label is the node or neighbour with the smallest hash.

    The table's size and its high-degree nodes are collected as a join profile during the write.
    """
    a, b = F.col("a"), F.col("b")
    min_endpoint = F.least(
        *(make_struct(place=F.xxhash64(node), node=node) for node in (a, b))
    )
    endpoints_df = edges_df.select(
        min_endpoint.alias("first"),
        explode_structs(make_struct(node=a), make_struct(node=b)),
    )
    labels_df = endpoints_df.groupBy("node").agg(
        F.min("first")["node"].alias("label"), F.count("*").alias("degree")
    )
    hot_key = F.when(
        F.col("degree") > edge_count * HOT_KEY_MIN_SHARE, F.xxhash64("node")
    )
    materialized_df, metrics = scratch.keep_measured(
        labels_df, size=total_bytes(labels_df), hot_keys=F.collect_list(hot_key)
    )
    return materialized_df, JoinProfile(**metrics)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a materialized ``(node, label)`` table of all nodes with an edge ``(a, b)`` to another.

    Nodes share a label, itself a node of the component, if and only if a path connects them. Each
    round maps every node to the node with the smallest hash among itself and its neighbours, until
    no edges remain. This collapses a star in two rounds and roughly halves a path in each,
    regardless of node ID order, and converged components drop out (see Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    with Scratch() as scratch:
        edges_df, edge_count = scratch.keep_counted(_deduplicate_edges(edges_df))
        round_mappings = []
        while edge_count:
            mapping_df, profile = _compute_contraction_labels(
                edges_df, edge_count, scratch
            )
            round_mappings.append(mapping_df)
            contracted_df = relabel(
                relabel(edges_df, "a", mapping_df, profile), "b", mapping_df, profile
            )
            remaining_df, edge_count = scratch.keep_counted(
                _deduplicate_edges(contracted_df)
            )
            scratch.release(edges_df)
            edges_df = remaining_df
        labels_df = (
            round_mappings.pop() if round_mappings else edges_df.toDF("node", "label")
        )
        for i, mapping_df in enumerate(reversed(round_mappings)):
            labels_df = relabel(
                mapping_df, "label", scratch.keep(labels_df) if i else labels_df
            )
        return materialize(labels_df.select("node", "label"))

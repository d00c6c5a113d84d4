"""Build the token-group matrix of :mod:`cohortflow.llm.jaccard` and compare its candidate groups."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import Ragged
from cohortflow.llm.set_groups import (
    Group,
    Links,
    Probes,
    compare_groups,
    select_prefix_tokens,
)
from cohortflow.llm.tasks import repartition_tasks
from cohortflow.operators.components import connected_components, relabel
from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import Scratch

# Approximate limits on the sets and tokens per group, which bound the cost of a comparison.
GROUP_SIZE = 512
GROUP_TOKENS = 256_000
# Salt buckets: a group that appears in many pairs is replicated across up to this many tasks.
NUM_LANES = 256

MEMBER_SCHEMA = (
    "group_id long, set_ids array<long>, copies array<long>, sizes array<long>"
)
GROUP_INDEX_SCHEMA = (
    "token_union array<long>, places array<int>, roots array<long>, links array<long>"
)
PAIR_KEYS = ["a_id", "b_id"]
# Size filter: whether cells ``q`` and ``g`` of the same token allow a link between their groups.
CANDIDATE_PAIR_CONDITION = (
    "q.group_id <> g.group_id AND q.smallest <= g.reach AND g.smallest <= q.reach"
)


def _concat_to_batch(parts: Sequence[Links | Probes]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*parts))), names=parts[0]._fields
    )


def _long_schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _aggregate_groups(salted_sets: DataFrame, bar: Fraction) -> DataFrame:
    """Build one group per ``min_hash`` and ``part``, including the links among its members."""

    def index_group(row: pa.StructScalar) -> tuple[np.ndarray, ...]:
        tokens = Ragged.of_bytes(row["tokens"].values).values.view(np.int64)
        token_union, token_indices = np.unique(tokens, return_inverse=True)
        group = Group(
            *(row[name].values.to_numpy() for name in Group._fields[:3]),
            token_union,
            token_indices,
        )
        singleton_links = Links(group.set_ids, group.set_ids, np.zeros(1, np.int64))
        intra_links = (
            compare_groups(group, group, bar)[0]
            if len(group.set_ids) > 1
            else singleton_links
        )
        return (
            token_union,
            token_indices.astype(np.int32),
            intra_links.root,
            intra_links.links,
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.drop_columns("tokens")
            index_columns = map(
                pa.array, zip(*map(index_group, batch.to_struct_array()))
            )
            names = [*members.schema.names, "token_union", "places", "roots", "links"]
            yield pa.record_batch([*members.columns, *index_columns], names=names)

    member = F.struct("set_id", "copies", "n_shingles", "tokens")
    return (
        salted_sets.groupBy("min_hash", "part")
        .agg(F.min("set_id").alias("group_id"), F.collect_list(member).alias("members"))
        .selectExpr(
            "group_id",
            "members.set_id AS set_ids",
            "members.copies AS copies",
            "members.n_shingles AS sizes",
            "members.tokens AS tokens",
        )
        .mapInArrow(index_batches, f"{MEMBER_SCHEMA}, {GROUP_INDEX_SCHEMA}")
    )


def _build_groups(
    sets: DataFrame, bar: Fraction, group_size: int, scratch: Scratch
) -> DataFrame:
    """Group the sets by min-hash, salting oversized buckets into as many parts as needed.

    Outliers, the sets not connected to most of their part, are regrouped separately. Otherwise a
    few outliers in every part would force all the parts to be compared with each other.
    """
    load_factor = F.greatest(
        F.count("*") / group_size, F.sum("n_shingles") / GROUP_TOKENS
    )

    def add_salt(df: DataFrame) -> tuple[DataFrame, int]:
        part_counts = df.groupBy("min_hash").agg(F.ceil(load_factor).alias("parts"))
        oversized, count = scratch.keep_counted(part_counts.where("parts > 1"))
        salt = F.pmod(F.xxhash64("set_id"), "parts")
        return (
            skew_aware_join(df, oversized, ["min_hash"], "left").withColumn(
                "part", salt
            ),
            count,
        )

    salted_sets, n_oversized = add_salt(sets)
    if not n_oversized:
        return _aggregate_groups(salted_sets, bar)
    outlier_ids = scratch.keep(
        _aggregate_groups(salted_sets.where("parts > 1"), bar)
        .selectExpr("roots", "inline(arrays_zip(set_ids, roots)) AS (set_id, root)")
        .where("2 * size(array_remove(roots, root)) > size(roots)")
        .select("set_id")
    )
    outliers = skew_aware_join(sets, outlier_ids, ["set_id"]).withColumn(
        "min_hash", F.bitwise_not("min_hash")
    )
    salted_outliers, _ = add_salt(outliers)
    return _aggregate_groups(
        skew_aware_join(salted_sets, outlier_ids, ["set_id"], "left_anti").unionByName(
            salted_outliers
        ),
        bar,
    )


def _build_probe_cells(groups: DataFrame, bar: Fraction, scratch: Scratch) -> DataFrame:
    """Return the matrix cells through which a group's members can link to other groups."""

    def select_probes(row: pa.StructScalar) -> Probes:
        group = Group.read(row)
        shared_tokens, counts = (
            field.to_numpy() for field in row["shared"].values.flatten()
        )
        frequencies = np.ones(len(group.token_union), np.int64)
        frequencies[np.searchsorted(group.token_union, shared_tokens)] = counts
        return select_prefix_tokens(
            group, row["roots"].values.to_numpy(), frequencies, bar
        )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_probes = list(map(select_probes, batch.to_struct_array()))
            group_ids = np.repeat(
                batch["group_id"].to_numpy(),
                [len(probes.token) for probes in group_probes],
            )
            yield _concat_to_batch(group_probes).append_column(
                "group_id", pa.array(group_ids)
            )

    matrix = groups.select("group_id", F.explode("token_union").alias("token"))
    token_counts = scratch.keep(matrix.groupBy("token").count().where("count > 1"))
    shared_by_group = (
        skew_aware_join(matrix, token_counts, ["token"])
        .groupBy("group_id")
        .agg(F.collect_list(F.struct("token", "count")).alias("shared"))
    )
    return groups.join(shared_by_group, "group_id").mapInArrow(
        probe_batches, _long_schema(*Probes._fields, "group_id")
    )


def _select_candidate_pairs(cell_pairs: DataFrame) -> DataFrame:
    pair_exprs = (
        "least(q.group_id, g.group_id) AS a_id",
        "greatest(q.group_id, g.group_id) AS b_id",
    )
    return cell_pairs.where(CANDIDATE_PAIR_CONDITION).selectExpr(*pair_exprs).distinct()


def _find_hub_pairs(cells: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair the group of each ``root`` with the hubs of up to two of its tokens.

    A token's hub is the group with the most slack in the size filter. Each root is paired with its
    best hub and with one chosen by hash, so that the hubs of a large cluster are all connected.
    """
    slack = (F.col("reach") - F.col("smallest")).alias("promise")
    best_cell = F.max(F.struct(slack, "group_id", "smallest", "reach")).alias("g")
    hubs = scratch.keep(cells.groupBy("token").agg(best_cell).where("g.promise >= 0"))
    candidates = skew_aware_join(
        cells.select("token", F.struct("*").alias("q")), hubs, ["token"]
    )
    candidate = F.struct("g", "q")
    choices = F.array(
        F.max(candidate), F.max_by(candidate, F.xxhash64("q.root", "token"))
    ).alias("choices")
    return _select_candidate_pairs(
        candidates.where(CANDIDATE_PAIR_CONDITION)
        .groupBy("q.root")
        .agg(choices)
        .select(F.inline("choices"))
    )


def _find_unresolved_pairs(cells: DataFrame) -> DataFrame:
    """Return all candidate pairs of groups, except those already known to be connected.

    Cells are connected if they have the same ``root``. Cells in their token's largest component
    (``settled``) are never joined with each other. The smaller of two linked sets also passes the
    size filter against its own size, so one side of the join is restricted to such cells.
    """
    common_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias("root")
    merged = cells.groupBy("token", "group_id", "settled").agg(
        F.min("smallest").alias("smallest"), F.max("reach").alias("reach"), common_root
    )
    queries = merged.withColumn("asks_settled", F.col("settled"))
    settled_join_key = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("settled")))
    )
    indexed_cells = merged.where("reach >= smallest").withColumn(
        "asks_settled", settled_join_key
    )
    cell_pairs = queries.alias("q").join(
        indexed_cells.alias("g"), ["token", "asks_settled"]
    )
    return _select_candidate_pairs(cell_pairs.where("nvl(q.root <> g.root, true)"))


def _find_unresolved_cells(
    cells: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the cells of tokens shared by several components, with ``root`` set to the component."""
    labelled = scratch.keep(relabel(cells, "root", components))
    largest_root = F.max(F.struct("count", "root"))["root"].alias("largest")
    by_token = labelled.groupBy("token", "root").count().groupBy("token")
    shared_tokens = scratch.keep(
        by_token.agg(largest_root, F.count("*").alias("roots")).where("roots > 1")
    )
    in_largest_component = F.col("root") == F.col("largest")
    return skew_aware_join(labelled, shared_tokens, ["token"]).withColumn(
        "settled", in_largest_component
    )


def _compare_pairs(groups: DataFrame, pairs: DataFrame, bar: Fraction) -> DataFrame:
    """Compare materialized pairs of groups and return the :class:`Links` of the linked sets."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_pairs = zip(map(Group.read, batch["a"]), map(Group.read, batch["b"]))
            result = _concat_to_batch(
                [links for a, b in group_pairs for links in compare_groups(a, b, bar)]
            )
            yield result.filter(result["links"].to_numpy() > 0)

    def lookup_groups(side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*PAIR_KEYS), NUM_LANES).alias("lane")
        grouped_pairs = pairs.groupBy(F.col(f"{side}_id").alias("group_id"), salt)
        pair_lists = grouped_pairs.agg(
            F.collect_list(F.struct(*PAIR_KEYS)).alias("pairs")
        )
        replicas = repartition_tasks(
            pair_lists.join(groups, "group_id"), "group_id", "lane"
        )
        return replicas.select(F.inline("pairs"), F.struct(*Group._fields).alias(side))

    return (
        lookup_groups("a")
        .join(lookup_groups("b"), PAIR_KEYS)
        .mapInArrow(compare_batches, _long_schema(*Links._fields))
    )


def find_similarity_components(
    sets: DataFrame, bar: Fraction, group_size: int, count_links: bool, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the connected components and links of ``sets`` at similarity threshold ``bar``.

    ``sets`` must be materialized, with columns ``(set_id, copies, n_shingles, min_hash, tokens)``.

    Individual links are never enumerated: a comparison yields one :class:`Links` row per set.
    Groups are first compared only with hubs, which connects a near-duplicate cluster of any size
    in two comparisons per group. All remaining candidate pairs are then compared. Pairs within one
    component cannot change the components, so they are skipped unless ``count_links`` is set.
    """

    def compute_components(links: DataFrame) -> DataFrame:
        return connected_components(links.selectExpr("set_id AS a", "root AS b"))

    groups = scratch.keep(_build_groups(sets, bar, group_size, scratch))
    cells = scratch.keep(_build_probe_cells(groups, bar, scratch))
    hub_pairs = scratch.keep(_find_hub_pairs(cells, scratch))
    intra_links = groups.selectExpr("inline(arrays_zip(set_ids, roots, links))")
    links = scratch.keep(_compare_pairs(groups, hub_pairs, bar).union(intra_links))
    components = compute_components(links)
    if count_links:
        remaining_cells = cells.withColumns(
            {"root": F.col("group_id"), "settled": F.lit(False)}
        )
    else:
        remaining_cells = _find_unresolved_cells(cells, components, scratch)
    remaining_pairs, count = scratch.keep_counted(
        _find_unresolved_pairs(remaining_cells).join(hub_pairs, PAIR_KEYS, "left_anti")
    )
    if count:
        new_links, count = scratch.keep_counted(
            _compare_pairs(groups, remaining_pairs, bar)
        )
        links = links.union(new_links)
    return compute_components(links) if count else components, links

"""Probabilistic record linkage for the misspellings and aliases that exact matching misses.

A *rule* derives match keys from a record that tolerate one kind of error. Each group of records
sharing a key is paired with one representative, the key's hub, so a key adds one edge per group.
Person ids are used to estimate each rule's precision, bucketed by how ambiguous the key is, and
candidate pairs with high enough confidence are accepted. There is no all-pairs comparison, and a
rule dominated by coincidental matches in a larger population is dropped automatically.

Every rule requires the same birth date or the same name, so all records sharing a key fall in one
such *block*. Records are partitioned by block, so their many keys are generated and consumed within
a single task.
"""

import json
import logging
import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import typo_blocking_key
from cohortflow.operators.components import connected_components, relabel
from cohortflow.operators.joins import (
    HOT_KEY_MIN_SHARE,
    skew_aware_join,
    with_group_totals,
)
from cohortflow.operators.linkage import (
    LINK_COLUMNS,
    compute_group_labels,
    assign_person_keys,
    initial_group,
    with_identity_columns,
)
from cohortflow.operators.shaping import with_pushdown_barrier, make_struct
from cohortflow.operators.sketches import approx_frequent_values
from cohortflow.session import materialize

log = logging.getLogger(__name__)

MATCH_ATTRIBUTES = ("sex", "ethnicity", "county")
CHARS_PER_EDIT = 3
# Lower bound on person id stability, so that a rule with no labelled pairs is never trusted.
MIN_ID_STABILITY = 0.75
# Keys are bucketed by their number of variants: 2, 3 or 4, 5 to 8, and so on.
NUM_AMBIGUITY_BUCKETS = 16
# The prior assumes that each additional variant of a key adds a false match probability of at least
# MIN_RISK. It carries the same weight as PRIOR_TRIALS labelled pairs.
MIN_RISK = 0.02
PRIOR_TRIALS = 20
# The keys for this many records take about 100 MB, which a task can sort without spilling.
RECORDS_PER_TASK = 100_000

# The fields two records must share under each rule. The first is the exact match, used only to
# measure person id stability. The last two apply only to records without a parseable birth date.
MATCH_RULES = {
    "exact": ("name", "born"),
    "misspelt_name": ("near_name", "born", "sex", "ethnicity"),
    "other_given_name": ("surname", "born", "sex", "ethnicity"),
    "other_surname": ("given_name", "born", "sex", "ethnicity"),
    "other_surname_same_county": ("given_name", "born", "sex", "county"),
    "other_birth_year": ("name", "birthday"),
    "no_birth_date": ("name", "sex", "ethnicity"),
    "no_birth_date_same_county": ("name", "sex", "county"),
}
BLOCKING_KEYS = ("born", "name")


def _initial_group_hash() -> Column:
    # Numeric values avoid a sort-based aggregate. A 64-bit hash collision is far rarer than a
    # false match.
    return F.xxhash64(initial_group())


def _build_match_keys(rows: DataFrame, block: str) -> DataFrame:
    """Generate each row's match ``key`` values for the rules that use the blocking key ``block``.

    ``applies`` flags whether the rule applies to the row. Rows share a ``variant`` if exact matching
    already links them; rows without a birth date get negative variants. ``lot`` is a pseudo-random
    sort key that selects which person id represents a variant.
    """
    is_dob_missing = F.col("born").isNull()
    record_hash = F.shiftrightunsigned(F.xxhash64("record_id"), 1)
    name_dob_hash = F.shiftrightunsigned(F.xxhash64("name", "born"), 1)
    typo_keys = [
        typo_blocking_key("name", CHARS_PER_EDIT, F.lit(i))
        for i in range(2 * CHARS_PER_EDIT)
    ]
    derived_columns = {
        "near_name": F.array(*typo_keys),
        "surname": F.substring_index("name", ",", 1),
        "given_name": F.substring_index("name", ",", -1),
        "birthday": F.month("born") * 100 + F.day("born"),
    }
    enriched = rows.withColumns(
        {
            **derived_columns,
            "block": F.xxhash64(block),
            "group": _initial_group_hash(),
            "record": record_hash,
            "identity": F.when(is_dob_missing, -record_hash).otherwise(name_dob_hash),
        }
    )
    rule_ids, keys, used_fields = [], [], set()
    for rule_id, fields in enumerate(MATCH_RULES.values()):
        if block != next(name for name in BLOCKING_KEYS if name in fields):
            continue
        used_fields.update(fields)
        exact_fields = [field for field in fields if field != "near_name"]
        not_null_sql = " AND ".join(f"{field} IS NOT NULL" for field in exact_fields)
        typo_key_exprs = [f"near_name[{i}]" for i in range(len(typo_keys))]
        for typo_key_expr in typo_key_exprs if "near_name" in fields else ["0"]:
            rule_ids.append(rule_id)
            keys.append(
                F.expr(
                    f"if({not_null_sql}, xxhash64({typo_key_expr}, {', '.join(exact_fields)}), NULL)"
                )
            )

    rule = F.col("rule")
    rule_uses_dob = F.lit(
        [bool({"born", "birthday"} & set(fields)) for fields in MATCH_RULES.values()]
    )
    enriched = enriched.replace("", None, ["surname", "given_name", *MATCH_ATTRIBUTES])
    # Without the barrier, the key expressions generate a method too large for the JVM to compile.
    return (
        with_pushdown_barrier(
            enriched, *(name for name in derived_columns if name in used_fields)
        )
        .select("*", F.posexplode(F.array(*keys)).alias("place", "key"))
        .where(F.col("key").isNotNull())
        .withColumn("rule", F.lit(rule_ids)[F.col("place")])
        .withColumn("key", F.xxhash64("rule", "key"))
        .withColumn("applies", is_dob_missing | rule_uses_dob[rule])
        .withColumn(
            "variant", F.when(rule == 0, F.col("record")).otherwise(F.col("identity"))
        )
        .withColumn("lot", F.when(F.col("person_id").isNotNull(), F.col("record")))
        .select(
            "block", "group", "person_id", "lot", "rule", "key", "applies", "variant"
        )
    )


def _deduplicate_variants(keys: DataFrame) -> DataFrame:
    """Return one row per key and variant, with a representative group and person id."""
    return keys.groupBy("key", "block", "rule", "variant").agg(
        F.min("group").alias("group"),
        F.min("applies").alias("applies"),
        F.min_by("person_id", "lot").alias("person_id"),
    )


def _get_shared_key_variants(
    rows: DataFrame, block: str, **aggregates: Column
) -> DataFrame:
    """Return the variants of the shared match keys for ``block``, with per-key ``aggregates``.

    A block too large for one task, such as a placeholder date, is partitioned by match key instead.
    Unshared keys in these skewed blocks are not filtered out.
    """
    rows = rows.where(F.col("name").isNotNull() & F.col(block).isNotNull())
    block_hash = F.xxhash64(block)
    frequent_blocks = approx_frequent_values(
        rows.select(block_hash.alias("block")), "block", HOT_KEY_MIN_SHARE
    )
    skewed_blocks = [
        row.block
        for row in frequent_blocks.collect()
        if row.estimated_rows > RECORDS_PER_TASK
    ]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(rows.count() / RECORDS_PER_TASK))

    key_window = Window.partitionBy("key", "block")
    has_multiple_variants = F.min("variant").over(key_window) != F.max("variant").over(
        key_window
    )
    shared_keys = (
        _build_match_keys(
            rows.where(~block_hash.isin(skewed_blocks)).repartition(
                num_partitions, block_hash
            ),
            block,
        )
        .withColumn(
            "is_shared", has_multiple_variants & F.bool_or("applies").over(key_window)
        )
        .where("is_shared")
    )
    variants = _deduplicate_variants(shared_keys).withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    if not skewed_blocks:
        return variants
    skewed_variants = materialize(
        _deduplicate_variants(
            _build_match_keys(rows.where(block_hash.isin(skewed_blocks)), block)
        )
    )
    return variants.unionByName(with_group_totals(skewed_variants, "key", **aggregates))


def _build_candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pair each non-hub variant of a shared key with its hub, as initial groups ``a`` and ``b``.

    ``same_id`` labels the pair by whether the person ids agree. ``rivals`` counts the variants that
    have a birth date under a rule that ignores it. These are distinct people, so a record can match
    only one of them.
    """
    is_rival, hub = ~F.col("applies"), F.col("hub")
    hub_priority = F.struct(
        is_rival, F.col("person_id").isNotNull(), "variant", "group", "person_id"
    )
    aggregates = {
        "hub": F.max(hub_priority),
        "variants": F.count("*"),
        "rivals": F.count_if(is_rival),
    }
    variants = reduce(
        DataFrame.unionByName,
        (
            _get_shared_key_variants(rows, block, **aggregates)
            for block in BLOCKING_KEYS
        ),
    )
    return variants.where(
        F.col("applies") & (F.col("variant") != hub["variant"])
    ).select(
        "rule",
        F.least(
            F.length(F.bin(F.col("variants") - 1)) - 1, F.lit(NUM_AMBIGUITY_BUCKETS - 1)
        ).alias("crowd"),
        "rivals",
        (F.col("person_id") == hub["person_id"]).alias("same_id"),
        hub["group"].alias("a"),
        F.col("group").alias("b"),
    )


def _match_confidence(evidence: DataFrame) -> Column:
    """Estimate a pair's match probability from the labelled pairs in its rule and ambiguity bucket.

    Person ids are reissued, so even a perfect rule sees id mismatches as often as exact matching
    does. Only the excess indicates false matches, and it is attributed entirely to the pairs whose
    ids differ.
    """
    counts = evidence.groupBy("rule", "crowd").agg(
        F.count_if("same_id"), F.count("same_id")
    )
    agreements, trials = np.zeros((2, len(MATCH_RULES), NUM_AMBIGUITY_BUCKETS))
    for rule, bucket, *bucket_counts in counts.collect():
        agreements[rule, bucket], trials[rule, bucket] = bucket_counts
    id_stability = max(
        (agreements[0].sum() + 1) / (trials[0].sum() + 2), MIN_ID_STABILITY
    )
    base_precision = np.minimum(
        (agreements[:, :1] + 1) / (trials[:, :1] + 2) / id_stability, 1
    )
    prior = base_precision * np.minimum(base_precision, 1 - MIN_RISK) ** (
        2 ** np.arange(NUM_AMBIGUITY_BUCKETS) - 1
    )
    posterior = np.minimum(
        (agreements / id_stability + PRIOR_TRIALS * prior) / (trials + PRIOR_TRIALS), 1
    )
    log.info(
        "precision of the match rules: %s",
        dict(zip(MATCH_RULES, posterior[:, :3].round(3).tolist())),
    )
    precision_lookup = F.from_json(
        F.lit(json.dumps(posterior.tolist())), "array<array<double>>"
    )
    precision = precision_lookup[F.col("rule")][F.col("crowd")]
    precision_given_mismatch = (
        precision * float(1 - id_stability) / (1 - precision * float(id_stability))
    )
    return F.when(~F.col("same_id"), precision_given_mismatch).otherwise(precision)


def _resolve_group_labels(exact: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize the final ``label`` and best fuzzy link of each linked initial ``group``.

    ``exact`` maps initial groups to exact-match labels, and the fuzzy ``links`` connect those labels.
    """
    match_details = make_struct(
        confidence=F.col("confidence"),
        matched_by=F.lit(list(MATCH_RULES))[F.col("rule")],
    )
    fuzzy_labels = materialize(
        links.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.max(match_details).alias("best"))
        .join(connected_components(links.select("a", "b")), "node")
        .select("node", "label", "best.*")
    )
    group_nodes = (
        exact.toDF("group", "node")
        .union(fuzzy_labels.select("node", "node"))
        .distinct()
    )
    group_labels = skew_aware_join(group_nodes, fuzzy_labels, ["node"], "left")
    return materialize(
        group_labels.withColumn("label", F.coalesce("label", "node")).drop("node")
    )


def match_persons_fuzzy(records: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Assign each record to a person by exact matching followed by fuzzy matching.

    ``person_key`` is the person's smallest record id and ``records`` their number of records.
    ``matched_by`` and ``confidence`` describe the best fuzzy link of the record's exact-match
    group, and are null if it has none.
    """
    rows = materialize(
        with_identity_columns(records).select(*LINK_COLUMNS, *MATCH_ATTRIBUTES)
    )
    exact_labels = compute_group_labels(rows).withColumns(
        {name: F.xxhash64(name) for name in ("node", "label")}
    )
    candidate_pairs = materialize(_build_candidate_pairs(rows).where("rivals < 2"))
    links = candidate_pairs.where("a <> b").withColumn(
        "confidence", _match_confidence(candidate_pairs)
    )
    links = links.where(F.col("confidence") >= min_confidence)
    # Apply exact-match labels to the few accepted pairs, so records are joined only at the end.
    links = materialize(
        relabel(relabel(links, "a", exact_labels), "b", exact_labels).where("a <> b")
    )

    members = rows.select("record_id", _initial_group_hash().alias("group"))
    members = skew_aware_join(
        members, _resolve_group_labels(exact_labels, links), ["group"], "left"
    )
    members = members.withColumn("group", F.coalesce("label", "group")).drop("label")
    people = assign_person_keys(members.distinct())
    return people.select(
        "record_id", "person_key", "records", "matched_by", "confidence"
    )

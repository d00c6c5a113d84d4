"""Record linkage: resolve records to people despite aliases and missing or reissued person ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_date
from cohortflow.functions.text import normalize_text
from cohortflow.operators.components import (
    connected_components,
    build_edges_from_shared_keys,
    relabel,
)
from cohortflow.operators.joins import with_group_totals
from cohortflow.session import materialize

LINK_COLUMNS = ("record_id", "person_id", "name", "born")


def with_identity_columns(records: DataFrame) -> DataFrame:
    """Add ``name`` (normalized full name) and ``born`` (date of birth), each null if invalid."""
    normalized = records.withColumns(
        {"name": normalize_text("full_name"), "born": parse_date("dob")}
    )
    return normalized.withColumn("name", F.nullif("name", F.lit("")))


def _link_keys() -> list[Column]:
    """Return the match keys in priority order: person id, name and date of birth, record id."""
    return [
        F.concat(F.lit("p"), F.col("person_id").cast("string")),
        F.concat(
            F.lit("n"), F.unix_date("born").cast("string"), F.lit(" "), F.col("name")
        ),
        F.concat(F.lit("r"), F.col("record_id")),
    ]


def initial_group() -> Column:
    """Return a row's group before linking, which is its highest-priority non-null match key."""
    return F.coalesce(*_link_keys())


def compute_group_labels(df: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for initial groups that share a match key with another group.

    ``df`` should be materialized. The graph stays small because only keys that span multiple
    groups produce edges.
    """
    memberships = df.select(
        initial_group().alias("node"),
        F.explode(F.array(*_link_keys()[1:])).alias("key"),
    ).where(F.col("key").isNotNull())
    return connected_components(build_edges_from_shared_keys(memberships))


def with_linked_group(identities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``record_id``, ``extra_cols`` and a ``group`` label shared by linked rows.

    Rows are linked by an exact match on record id, person id, or name and date of birth.
    Links are transitive.
    """
    link_df = materialize(
        identities.select(*dict.fromkeys([*LINK_COLUMNS, *extra_cols]))
    )
    initial_groups = link_df.select(
        "record_id", *extra_cols, initial_group().alias("group")
    )
    return relabel(initial_groups, "group", compute_group_labels(link_df))


def assign_person_keys(members: DataFrame) -> DataFrame:
    """Add each ``group``'s minimum record id and record count to deduplicated records."""
    aggregates = {"person_key": F.min("record_id"), "records": F.count("*")}
    return with_group_totals(materialize(members), "group", **aggregates)


def link_persons(records: DataFrame) -> DataFrame:
    """Map each record to its person's key (minimum record id) and record count."""
    members = with_linked_group(with_identity_columns(records)).distinct()
    return assign_person_keys(members).select("record_id", "person_key", "records")

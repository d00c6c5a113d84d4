"""Change data capture (CDC): deduplicate updates, apply them to records and build status history.

Updates can be late, out of order or duplicated. A record's latest update is the one with the
greatest ``changed_at``, then ``update_id``, so results do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.text import or_blank
from cohortflow.operators.cleaning import (
    add_derived_columns,
    is_in_custody,
    is_valid_stay,
)
from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import materialize


def is_delete() -> Column:
    """Return whether an update is a delete. Any other ``op`` is a full-record upsert."""
    return F.col("op").eqNullSafe("delete")


def update_precedence() -> Column:
    """Return the sort key for a record's updates. The greatest value takes precedence."""
    return F.struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest update for each ``record_id``, which may be a delete."""
    value_cols = [name for name in updates.columns if name != "record_id"]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct(update_precedence(), *tie_breakers)
    ).alias("winner")
    latest_updates = (
        updates.groupBy("record_id").agg(latest_row).select("record_id", "winner.*")
    )
    return latest_updates.select(*updates.columns)


def with_custody_offence(updates: DataFrame) -> DataFrame:
    """Select each update's IDs, timestamps and ``crime_type``.

    ``crime_type`` is null unless the update upserts a valid stay that is in custody.
    """
    offence = F.when(
        ~is_delete() & is_in_custody() & is_valid_stay(), F.col("crime_type")
    )
    metadata_cols = ("record_id", "update_id", "changed_at", "arrived_at")
    return add_derived_columns(updates).select(
        *metadata_cols, offence.alias("crime_type")
    )


def apply_updates(records: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all rows of each updated record.

    Unchanged records keep their duplicates and have a null ``update_id``. ``latest_updates`` is
    read more than once, so it should be stored or materialized.
    """
    unchanged = skew_aware_join(
        records, latest_updates.select("record_id"), ["record_id"], "left_anti"
    )
    columns = [name for name in records.columns if name != "update_id"]
    upserts = latest_updates.where(~is_delete()).select(*columns, "update_id")
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def compute_admission_deltas(stays: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the non-zero net ``change`` in admissions from ``updates``, per month and offence.

    Each existing stay of an updated record counts as -1, and its latest update counts as +1 if it
    upserts a valid stay. ``stays`` needs only ``record_id``, ``time_step`` and ``crime_type``.
    """
    group_cols = ["time_step", "crime_type"]
    flagged_updates = add_derived_columns(updates).select(
        "record_id",
        "changed_at",
        "update_id",
        *group_cols,
        (is_valid_stay() & ~is_delete()).alias("counts")
    )
    latest_updates = materialize(get_latest_updates(flagged_updates))
    replaced_stays = skew_aware_join(
        stays, latest_updates.select("record_id"), ["record_id"], "left_semi"
    )
    return (
        replaced_stays.select(*group_cols, F.lit(-1).alias("sign"))
        .unionByName(
            latest_updates.where("counts").select(*group_cols, F.lit(1).alias("sign"))
        )
        .groupBy(*group_cols)
        .agg(F.sum("sign").alias("change"))
        .where(F.col("change") != 0)
    )


def _merge_adjacent_periods(periods: DataFrame, partition_col: str) -> DataFrame:
    """Merge consecutive periods with the same status, per record and ``partition_col``.

    A period with a ``valid_to`` was closed by a status change and never merges with the next one.
    An open period ends where the next period in its window partition starts. ``is_first`` flags
    the first run in each window partition.
    """
    window = Window.partitionBy("record_id", partition_col).orderBy("valid_from")
    status = F.col("custody_status")
    status_changed = ~F.lag(status).over(window).eqNullSafe(status)
    has_previous = F.lag("valid_from").over(window).isNotNull()
    is_previous_closed = F.lag("valid_to").over(window).isNotNull()
    return (
        periods.withColumns(
            {
                "breaks": is_previous_closed | (has_previous & status_changed),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy("record_id", partition_col, "run", "custody_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("updates").alias("updates"),
        )
        .withColumn("is_first", F.col("run") == 0)
    )


def custody_status_history(updates: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Build an SCD Type 2 history of each record's custody status. A null status means deleted.

    The feed can be heavily skewed towards one record, so runs of the same status are first merged
    within time slices. Only a slice's first and last runs can cross its boundaries, so only those
    share a record-wide window partition. Every other run is final and gets its own partition key.
    """
    status = F.when(~is_delete(), or_blank("custody_status"))
    status_events = (
        updates.groupBy("record_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(status, "update_id").alias("custody_status"))
        .withColumns(
            {
                "valid_to": F.lit(None).cast("timestamp"),
                "updates": F.lit(1),
                "slice": F.floor(F.unix_seconds("valid_from") / slice_seconds),
            }
        )
    )
    is_final = ~F.col("is_first") & F.col("valid_to").isNotNull()
    slice_runs = _merge_adjacent_periods(status_events, "slice").withColumn(
        "lane", F.when(is_final, F.col("valid_from"))
    )
    return _merge_adjacent_periods(slice_runs, "lane").select(
        "record_id", "valid_from", "valid_to", "custody_status", "updates"
    )

"""A versioned record store, updated incrementally from a change data capture (CDC) feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.updates import apply_updates, get_latest_updates
from cohortflow.session import materialize, run_concurrently
from cohortflow.sources.versions import VersionedTable

WATERMARK_COLUMNS = ["record_id", "changed_at", "update_id"]


class RecordStore:
    """A merge-on-read table made up of record snapshots and batches of changes.

    Applying a batch does not read the records. It writes only the updates that supersede all
    earlier ones to ``changes/version=<n>``. ``records/version=<n>`` is the full snapshot after
    batch ``n``; :meth:`consolidate` writes one, and :meth:`read` merges any later batches into it.

    ``winners/version=<n>`` holds each record's watermark: when it last changed, including deletes.
    This prevents stale, late-arriving updates from overwriting newer ones, and means that batches
    up to ``n`` are never read again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._records = VersionedTable(spark, f"{root}/records")
        self._changes = VersionedTable(spark, f"{root}/changes")
        self._winners = VersionedTable(spark, f"{root}/winners")

    def create(self, records: DataFrame) -> None:
        """Write the initial snapshot, unless the store already has one."""
        if not self._records.versions():
            self._records.write(
                records.withColumn("update_id", F.lit(None).cast("long")), 0
            )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates atomically and idempotently."""
        pending_ids = self._pending()
        batch_id = max(pending_ids, default=self._consolidated()) + 1
        watermarks = self._history(pending_ids, like=updates).select(WATERMARK_COLUMNS)
        if batch_id > 1:
            watermarks = skew_aware_join(
                watermarks,
                updates.select("record_id").distinct(),
                ["record_id"],
                "semi",
            )
        combined = updates.withColumn("is_new", F.lit(True)).unionByName(
            watermarks.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        latest_updates = get_latest_updates(combined, ~F.col("is_new"))
        self._changes.write(latest_updates.where("is_new").drop("is_new"), batch_id)

    def read(self) -> DataFrame:
        """Return the current records with their last ``update_id`` (null if never updated)."""
        if pending_ids := self._pending():
            return self._merged(materialize(self._winners_after(pending_ids)))
        return self._records.latest()

    def consolidate(self) -> None:
        """Compact pending changes, if there are any, into a new plain Parquet snapshot."""
        pending_ids = self._pending()
        if pending_ids and not self._changes.read(pending_ids).isEmpty():
            latest_updates = self._winners_after(pending_ids)
            batch_id = pending_ids[-1]
            self._winners.write(latest_updates, batch_id)
            self._records.write(
                self._merged(self._winners.read([batch_id], like=latest_updates)),
                batch_id,
            )

    def _consolidated(self) -> int:
        return max(self._records.versions(), default=0)

    def _pending(self) -> list[int]:
        snapshot_version = self._consolidated()
        return [
            batch_id
            for batch_id in self._changes.versions()
            if batch_id > snapshot_version
        ]

    def _history(
        self, pending_ids: list[int], like: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored updates. Those already compacted have null ``op`` and values."""
        changes = self._changes.read(pending_ids, like)
        snapshot_version = self._consolidated()
        compacted = self._winners.read(
            [snapshot_version] if snapshot_version else [], like=changes
        )
        return changes.unionByName(
            compacted.select(WATERMARK_COLUMNS), allowMissingColumns=True
        )

    def _winners_after(self, pending_ids: list[int]) -> DataFrame:
        return get_latest_updates(self._history(pending_ids))

    def _merged(self, latest_updates: DataFrame) -> DataFrame:
        return apply_updates(
            self._records.latest(), latest_updates.where(F.col("op").isNotNull())
        )


def batch_by_arrival_time(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a change feed into up to ``batches`` equal arrival-time intervals, earliest first."""
    arrival_micros = F.unix_micros("arrived_at")
    min_arrival, max_arrival = updates.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_arrival is None:
        return
    interval = (max_arrival - min_arrival) // batches + 1
    for start in range(min_arrival, max_arrival + 1, interval):
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(start + offset)) for offset in (0, interval - 1)
        )
        yield updates.where(F.col("arrived_at").between(start_ts, end_ts))


def merge_record_updates(
    records: DataFrame, updates: DataFrame, destination: str, batches: int = 3
) -> DataFrame:
    """Store the records, apply the updates in batches by arrival time, and return the merged table.

    Each batch writes only its changes. Compact them periodically with
    :meth:`RecordStore.consolidate` to keep reads cheap.
    """
    store = RecordStore(records.sparkSession, destination)

    def apply_batches() -> None:
        for batch in batch_by_arrival_time(updates, batches):
            store.apply(batch)

    run_concurrently(records.sparkSession, lambda: store.create(records), apply_batches)
    return store.read()

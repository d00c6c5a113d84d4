"""Test the batch jobs that consume the change feed: merge, refresh and status history."""

import random
import shutil
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortflow.jobs.backfill import backfill_population_snapshots
from cohortflow.jobs.record_store import RecordStore, merge_record_updates
from cohortflow.jobs.refresh import refresh_admissions
from cohortflow.operators.updates import custody_status_history
from cohortflow.schemas import UPDATES_SCHEMA
from cohortflow.sources.tables import read_records, read_updates
from cohortflow.sources.versions import VersionedTable
from tests.support import FEED_START, assert_rows_equal, make_df, record, select, update

MERGED_RECORDS_SQL = "result_of(merge_record_updates)"


def test_merge_is_invariant_to_order_replay_and_compaction(
    spark, awkward, awkward_tables, tmp_path
):
    updates = random.Random(0).sample(
        awkward["record_updates"], len(awkward["record_updates"])
    )
    store = RecordStore(spark, str(tmp_path))
    for batch_id in (0, 1, 0, 2):
        store.create(read_records(spark, awkward_tables))
        store.apply(make_df(spark, updates[batch_id::3], UPDATES_SCHEMA))
        if batch_id == 1:
            store.consolidate()
    assert_rows_equal(
        store.read(), select(awkward_tables, f"FROM {MERGED_RECORDS_SQL}")
    )


def test_stale_update_does_not_undo_delete_and_failed_batch_is_not_committed(
    spark, tmp_path
):
    store = RecordStore(spark, str(tmp_path))
    store.create(make_df(spark, [record(), record(), record(record_id="other")]))
    store.apply(make_df(spark, [update(5, changed=10, op="delete")], UPDATES_SCHEMA))
    store.consolidate()
    store.apply(make_df(spark, [update(9, changed=1, arrived=99)], UPDATES_SCHEMA))

    failing_df = make_df(
        spark, [update(20, 20), update(21, 21, record_id="other")], UPDATES_SCHEMA
    )
    error_expr = F.when(F.col("update_id") == 21, F.raise_error("stop")).cast("string")
    with pytest.raises(PySparkException):
        store.apply(failing_df.withColumn("remarks", error_expr))
    assert_rows_equal(store.read().select("record_id", "update_id"), [("other", None)])


def test_expiring_compacted_batches_preserves_tombstones(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.create(make_df(spark, [record()]))
    batches = [update(5, changed=10, op="delete")], [
        update(6, changed=11, record_id="new")
    ]
    for batch in batches:
        store.apply(make_df(spark, batch, UPDATES_SCHEMA))
        store.consolidate()
        shutil.rmtree(tmp_path / "changes")

    stale_updates = [
        update(7, changed=1),
        update(8, changed=2, record_id="new", op="delete"),
    ]
    store.apply(make_df(spark, stale_updates, UPDATES_SCHEMA))
    assert_rows_equal(store.read().select("record_id", "update_id"), [("new", 6)])


def test_replaying_change_feed_is_idempotent(spark, awkward_tables, tmp_path):
    inputs = read_records(spark, awkward_tables), read_updates(spark, awkward_tables)
    records_table, changes_table = (
        VersionedTable(spark, f"{tmp_path}/{n}") for n in ("records", "changes")
    )
    merge_record_updates(*inputs, str(tmp_path))
    assert records_table.versions() == [0]
    for _ in range(2):
        RecordStore(spark, str(tmp_path)).consolidate()
        merged_df = merge_record_updates(*inputs, str(tmp_path), batches=1)
        assert records_table.versions() == [0, 3] and changes_table.latest().isEmpty()
    assert_rows_equal(merged_df, select(awkward_tables, f"FROM {MERGED_RECORDS_SQL}"))


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_backfilled_snapshots_match_full_recompute(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    initial_rows = select(
        data_dir, "SELECT record_id, crime_type FROM stays WHERE held"
    )
    sql = """
        SELECT record_id, if(op <> 'delete' AND held AND outcome = 'stay', crime_type, NULL),
            month_no(changed_at), greatest(month_no(changed_at), month_no(arrived_at))
        FROM interpreted ORDER BY changed_at, update_id
    """
    updates = select(data_dir, sql, "record_updates")
    expected = []

    def compute_population_as_of(step, time_column_index):
        latest_by_id = {
            row[0]: row[1] for row in updates if row[time_column_index] <= step
        }
        unchanged_keys = [
            key for record_id, key in initial_rows if record_id not in latest_by_id
        ]
        return Counter(unchanged_keys + [key for key in latest_by_id.values() if key])

    for step in range(254, max(254, *(row[3] for row in updates)) + 1):
        revised, as_known = compute_population_as_of(step, 2), compute_population_as_of(
            step, 3
        )
        expected += [
            (step, key, revised[key], as_known[key]) for key in revised | as_known
        ]
    inputs = read_records(spark, data_dir), read_updates(spark, data_dir)
    assert_rows_equal(backfill_population_snapshots(*inputs, str(tmp_path)), expected)


def test_backfill_rerun_overwrites_months_even_with_empty_results(spark, tmp_path):
    def run_backfill(arrived):
        updates = [
            update(1, changed=1, arrived=arrived, op="delete"),
            update(2, 1000, op="delete"),
        ]
        inputs = make_df(spark, [record(days=None)] * 2), make_df(
            spark, updates, UPDATES_SCHEMA
        )
        return backfill_population_snapshots(*inputs, str(tmp_path))

    assert_rows_equal(
        run_backfill(arrived=1000), [(254, "THEFT|D", 2, 2), (255, "THEFT|D", 0, 2)]
    )
    assert_rows_equal(run_backfill(arrived=2), [(254, "THEFT|D", 2, 2)])


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_refresh_matches_full_recompute_and_is_idempotent(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    records_df = read_records(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    old_counts, new_counts = (
        Counter(select(data_dir, "SELECT time_step, crime_type FROM stays", source))
        for source in ("custody_records", MERGED_RECORDS_SQL)
    )
    expected_changes = [
        (*key, old_counts[key], new_counts[key]) for key in old_counts | new_counts
    ]
    expected_changes = [row for row in expected_changes if row[2] != row[3]]

    table = VersionedTable(spark, str(tmp_path / "admissions"))
    early_updates_df = updates_df.where(
        F.col("arrived_at") < FEED_START + timedelta(20)
    )
    refresh_admissions(records_df, early_updates_df, str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            refresh_admissions(records_df, updates_df, str(tmp_path)), expected_changes
        )
        assert table.versions() == [0, 1, 2]
    assert_rows_equal(
        table.latest(), [(*key, count) for key, count in new_counts.items()]
    )


@pytest.mark.parametrize("slice_seconds", [1, 1800, 86_400, 10**10])
def test_status_history_is_invariant_to_time_bucket_size(
    spark, awkward_tables, slice_seconds
):
    history_df = custody_status_history(
        read_updates(spark, awkward_tables), slice_seconds
    )
    assert_rows_equal(
        history_df, select(awkward_tables, "FROM result_of(custody_status_history)")
    )

"""Test streaming jobs against batch results, with out-of-order input and a replayed micro-batch."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.schemas import MINIMUMS_SCHEMA, UPDATES_SCHEMA
from cohortflow.sources.tables import TABLE_SCHEMAS, read_minimums, read_records
from cohortflow.sources.versions import VersionedTable
from cohortflow.streaming import feed, records
from cohortflow.streaming.batches import (
    STATE_STORE_SETTING,
    read_parquet_stream,
    get_output_table,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    record,
    select,
    settings,
    update,
)


@pytest.fixture
def play(spark, awkward, tmp_path, monkeypatch):
    """Return a function that runs a streaming job over three files with one injected failure.

    The job fails after writing its second micro-batch to ``table_name`` and is then restarted.
    """

    def run_with_restart(job, source_name, table_name):
        rows = awkward[source_name]
        schema = TABLE_SCHEMAS[source_name]
        rows = random.Random(0).sample(rows, len(rows))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(rows[batch_id::3], schema),
                input_dir / f"{batch_id}.parquet",
            )
        stream = read_parquet_stream(spark, str(input_dir), schema, files_per_batch=1)
        output_table = get_output_table(spark, str(tmp_path), table_name)
        original_write = VersionedTable.write

        def write_then_crash(self, df, version):
            original_write(self, df, version)
            if (self, version) == (output_table, 1):
                raise InterruptedError("crash before the batch is committed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(VersionedTable, "write", write_then_crash)
            job(stream, destination=str(tmp_path)).awaitTermination()
        job(stream, destination=str(tmp_path)).awaitTermination()
        assert output_table.versions()[-3:] == [0, 1, 2]
        return output_table

    return run_with_restart


def test_cleaning_processes_each_record_exactly_once(
    spark, play, awkward_tables, tmp_path
):
    stays = play(records.stream_clean_stays, "custody_records", "stays")
    assert_rows_equal(
        stays.read(stays.versions()),
        select(awkward_tables, "FROM result_of(clean_stays)"),
    )
    outcomes_sql = "SELECT source_year, outcome, count(*) FROM interpreted GROUP BY ALL"
    assert_rows_equal(
        records.read_cleaning_outcomes(spark, str(tmp_path)),
        select(awkward_tables, outcomes_sql),
    )


def test_outflows_aggregate_late_records_by_event_time(play, awkward_tables):
    table = play(records.stream_outflows, "custody_records", "outflows")
    assert_rows_equal(
        table.latest(), select(awkward_tables, "FROM result_of(outflows_plain)")
    )


def test_release_hazard_matches_batch_life_table(play, awkward_tables):
    table = play(records.stream_release_hazard, "custody_records", "release_hazard")
    sql = "SELECT crime_type, duration, exits, at_risk, hazard FROM result_of(release_hazard)"
    assert_rows_equal(table.latest(), select(awkward_tables, sql))


@pytest.mark.parametrize("compaction", [1, 50])
def test_population_matches_batch_result_on_merged_records(
    spark, play, awkward_tables, compaction
):
    initial_df = read_records(spark, awkward_tables)
    job = partial(
        feed.stream_total_population,
        records=initial_df,
        batches_per_compaction=compaction,
    )
    table = play(job, "record_updates", "total_population")
    sql = "SELECT * EXCLUDE time_step FROM result_of(total_population)"
    assert_rows_equal(
        table.latest(), select(awkward_tables, sql, "result_of(merge_record_updates)")
    )


def test_daily_counts_ignore_duplicates_and_session_time_zone(
    spark, play, awkward_tables
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        table = play(feed.stream_daily_updates, "record_updates", "daily_updates")
    sql = """
        SELECT changed_at::DATE, count(*), count(*) FILTER (op = 'delete'),
            count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR)
        FROM (SELECT DISTINCT * FROM record_updates) GROUP BY ALL
    """
    assert_rows_equal(table.latest(), select(awkward_tables, sql))


def test_each_early_release_is_flagged_once(spark, play, awkward_tables):
    job = partial(
        feed.stream_early_releases, minimums=read_minimums(spark, awkward_tables)
    )
    flags = play(job, "record_updates", "early_releases")
    sql = """
        SELECT DISTINCT record_id, crime_type, admitted, end_date, los_days, mm
        FROM stays JOIN offence_minimums ON crime = crime_type
        WHERE released_on IS NOT NULL AND los_days < 365 * mm
    """
    expected = select(awkward_tables, sql, "(FROM record_updates WHERE op <> 'delete')")
    assert expected
    assert_rows_equal(flags.read(flags.versions()), expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new update file and returns a stream over all such files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def append_updates(*updates):
        file_count = len(list(input_dir.iterdir()))
        pq.write_table(
            make_arrow_table(updates, UPDATES_SCHEMA),
            input_dir / f"{file_count}.parquet",
        )
        return read_parquet_stream(spark, str(input_dir), UPDATES_SCHEMA)

    return append_updates


def test_flags_are_deduplicated_across_lookup_changes_using_rocksdb_state(
    spark, deliver, tmp_path
):
    early_release = update(1, changed=1, latest_release_date="2010-02-11")
    for minimum_years in (1.0, 2.0):
        lookup_df = make_df(
            spark, [{"crime": "THEFT|D", "mm": minimum_years}], MINIMUMS_SCHEMA
        )
        query = feed.stream_early_releases(
            deliver(early_release), lookup_df, str(tmp_path)
        )
        query.awaitTermination()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    flags = get_output_table(spark, str(tmp_path), "early_releases")
    assert_rows_equal(
        flags.read(flags.versions()).select("record_id", "mm"), [("r1", 1.0)]
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_small_batch_reads_only_affected_state_bucket(spark, deliver, tmp_path):
    in_custody_df = make_df(
        spark, [record(days=None, record_id=f"r{i}") for i in range(99)]
    )
    feed.stream_total_population(
        deliver(update(1, 1)), in_custody_df, str(tmp_path)
    ).awaitTermination()
    part_files = list(tmp_path.glob("holdings/*/bucket=*/part-*"))
    unaffected_files = [
        p
        for p in part_files
        if "r1" not in pq.ParquetFile(p).read()["record_id"].to_pylist()
    ]
    assert len(unaffected_files) == len(part_files) - 1 > 3
    for path in unaffected_files:
        path.write_bytes(b"deliberately unreadable")
    stream = deliver(update(2, 2, op="delete"))
    feed.stream_total_population(
        stream, in_custody_df, str(tmp_path), buckets=3
    ).awaitTermination()
    population = get_output_table(spark, str(tmp_path), "total_population").latest()
    assert_rows_equal(population, [("prison", 98, "THEFT|D")])

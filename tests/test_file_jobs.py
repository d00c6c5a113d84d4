"""Tests for the jobs that turn CSV files into published tables, exports and stored stays."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortflow.conventions import YEARS
from cohortflow.jobs import intake, load_years, model_inputs, one_year, saved_exports
from cohortflow.schemas import FILE_COLUMNS, RECORDS_SCHEMA
from cohortflow.session import get_checkpoint_dir
from cohortflow.sources.csv_files import BadInputError
from cohortflow.sources.saved_files import read_saved_populations
from cohortflow.sources.tables import read_records
from cohortflow.sources.yearly_files import DateDialect
from tests.support import (
    assert_rows_equal,
    record,
    select,
    write_record_file,
    write_year_files,
)

RECORDS_IN_RANGE_SQL = "(FROM custody_records WHERE source_year BETWEEN 2000 AND 2020)"


@pytest.fixture(scope="module")
def year_files(awkward, tmp_path_factory):
    return write_year_files(
        tmp_path_factory.mktemp("years"), awkward["custody_records"], YEARS
    )


@pytest.fixture
def stated(awkward_tables):
    return lambda query: select(
        awkward_tables, f"FROM result_of({query})", RECORDS_IN_RANGE_SQL
    )


def contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_exported_lines(path):
    """Return the header and rows of a CSV export, in part file order."""
    headers, rows = set(), []
    for part_file in sorted(Path(path).glob("part-*")):
        header, *lines = csv.reader(part_file.read_text("utf-8").splitlines())
        headers.add(tuple(header))
        rows += lines
    [header] = headers
    return header, rows


def test_publish_writes_all_three_tables(spark, year_files, stated, tmp_path):
    run = model_inputs.publish_model_inputs(spark, year_files, str(tmp_path), "base")
    assert [tuple(run.funnel.values())] == stated("cleaning_funnel")
    for name, df in (
        model_inputs.read_published(spark, str(tmp_path), "base")._asdict().items()
    ):
        assert_rows_equal(df, stated(name))
        assert spark.read.parquet(run.paths[name]).dtypes == df.dtypes


def test_rerun_with_empty_input_overwrites_only_its_own_tag(
    spark, year_files, tmp_path
):
    output_dir = tmp_path / "out"
    for tag in ("one", "two"):
        model_inputs.publish_model_inputs(
            spark, year_files, str(output_dir), tag, [2018]
        )
    other_tag_files = contents(output_dir / "outflows" / "tag=two")

    empty_input = write_year_files(tmp_path / "blank", [], [2018])
    run = model_inputs.publish_model_inputs(
        spark, empty_input, str(output_dir), "one", [2018]
    )
    assert set(run.funnel.values()) == {0}
    assert all(
        df.isEmpty()
        for df in model_inputs.read_published(spark, str(output_dir), "one")
    )
    assert contents(output_dir / "outflows" / "tag=two") == other_tag_files


def test_partially_published_tag_is_rejected_until_republished(spark, tmp_path):
    input_dir = write_year_files(tmp_path / "in", [record()], [2010])
    output_dir = str(tmp_path / "out")
    run = model_inputs.publish_model_inputs(
        spark, input_dir, output_dir, "base", [2010]
    )
    metadata = model_inputs.read_run_metadata(spark, output_dir, "base")
    assert (metadata["years"], metadata["rate"], metadata["stays"]) == ([2010], 0.43, 1)

    failing_df = run.tables.outflows.withColumn(
        "crime_type", F.raise_error("stop").cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        model_inputs.write_published(
            run.tables._replace(outflows=failing_df), output_dir, "base", metadata
        )
    with pytest.raises(BadInputError, match="no finished run"):
        model_inputs.read_published(spark, output_dir, "base")

    model_inputs.write_published(run.tables, output_dir, "base", metadata)
    assert model_inputs.read_published(spark, output_dir, "base").outflows.count() == 1


def test_numbered_export_applies_assumptions_and_reads_back_as_snapshot(
    spark, tmp_path
):
    open_stays = [record(days=None), record(days=None, record_id="r2", crime1="ARSON")]
    input_dir = write_year_files(tmp_path / "in", open_stays * 2, [2010])
    assumptions = model_inputs.Assumptions(
        rate=0.2, time_step=9, cap=24, drop_repeats=True
    )
    run = model_inputs.export_model_inputs(
        spark, input_dir, str(tmp_path), [2010], assumptions, stamp=5, row_numbers=True
    )
    assert read_exported_lines(run.paths["total_population"]) == (
        ("row_no", "compartment", "total_population", "time_step", "crime_type"),
        [["0", "prison", "1", "9", "ARSON|D"], ["1", "prison", "1", "9", "THEFT|D"]],
    )
    transitions = set(
        map(tuple, model_inputs.read_exports(spark, run.paths).transitions.collect())
    )
    assert ("prison", "release", 1.0, 24, "THEFT|D") in transitions
    assert ("release", "prison", 0.1, 12, "THEFT|D") in transitions
    assert read_saved_populations(spark, str(tmp_path), "total_population").count() == 2


@pytest.mark.parametrize("given", [{"rate": 1.0}, {"rate": -0.1}, {"cap": 0}])
def test_invalid_assumptions_are_rejected(given):
    with pytest.raises(BadInputError):
        model_inputs.Assumptions(**given)


def test_saved_snapshots_are_read_with_or_without_row_numbers(spark, tmp_path):
    header = "compartment,total_population,time_step,crime_type"
    numbered_csv = f',{header}\n0,prison,3,250,Z|D\n1,prison,4,250," A, B|E"\n'
    (tmp_path / "held7.csv").write_text(numbered_csv)
    (tmp_path / "held8.csv").write_text(
        f"{header}\nprison,5,254,Z|D\nprison,6,254,B|E\n"
    )
    assert_rows_equal(
        read_saved_populations(spark, str(tmp_path), "held"),
        [
            (7, 0, "prison", 3, 250, "Z|D"),
            (7, 1, "prison", 4, 250, " A, B|E"),
            (8, 0, "prison", 6, 254, "B|E"),
            (8, 1, "prison", 5, 254, "Z|D"),
        ],
    )
    reordered_csv = (
        ",compartment,time_step,total_population,crime_type\n0,prison,250,3,Z|D\n"
    )
    (tmp_path / "held9.csv").write_text(reordered_csv)
    with pytest.raises(Exception, match="CSV header"):
        read_saved_populations(spark, str(tmp_path), "held").collect()


def test_bad_input_fails_before_any_write(spark, tmp_path):
    input_dir = write_year_files(tmp_path, [record()], [2010])
    output_dir = tmp_path / "out"
    write_record_file(
        tmp_path / "inmates2011.csv", [], [c for c in FILE_COLUMNS if c != "class3"]
    )
    (tmp_path / "inmates2012.csv").touch()
    for year, message in (
        (2009, "is missing"),
        (2011, "columns class3"),
        (2012, "custodyStatus"),
    ):
        with pytest.raises(BadInputError, match=message):
            model_inputs.publish_model_inputs(
                spark, input_dir, str(output_dir), "t", [2010, year]
            )
    with pytest.raises(BadInputError, match="run tag"):
        model_inputs.publish_model_inputs(
            spark, input_dir, str(output_dir), "../up", [2010]
        )
    assert not output_dir.exists()


@pytest.mark.parametrize("damaged", ['"THEFT', "THEFT, GRAND"])
def test_jobs_write_nothing_for_malformed_csv(spark, tmp_path, damaged):
    input_dir = write_year_files(tmp_path / "in", [record()] * 9, [2010])
    output_dir = str(tmp_path / "out")
    jobs = [
        lambda: model_inputs.publish_model_inputs(
            spark, input_dir, output_dir, "base", [2010]
        ),
        lambda: model_inputs.export_model_inputs(spark, input_dir, output_dir, [2010]),
        lambda: one_year.export_year(spark, input_dir, output_dir, 2010),
        lambda: one_year.export_daily_hazard(spark, input_dir, output_dir, 2010),
        lambda: load_years.load_years(spark, input_dir, output_dir),
    ]
    for job in jobs[3:]:
        job()
    before = contents(output_dir)
    path = Path(input_dir, "inmates2010.csv")
    path.write_text(path.read_text().replace("THEFT", damaged, 1))
    for job in jobs:
        with pytest.raises(BadInputError, match="inmates2010.csv has"):
            job()
    assert contents(output_dir) == before


def test_strict_dates_accept_only_configured_formats(spark, tmp_path):
    dates = {
        "date_received_original": "4.3.2018",
        "date_received_current": "2018-03-04 09:30:00",
    }
    rows = [record("2018-03-04", None, conditional_release_date="LIFE", **dates)]
    input_dir = write_year_files(tmp_path / "in", rows, [2018])
    output_dir = tmp_path / "out"

    def publish(dialect):
        args = input_dir, str(output_dir), "tag"
        return model_inputs.publish_model_inputs(spark, *args, [2018], dialect=dialect)

    with pytest.raises(
        BadInputError, match="2018 has a dateReceivedCurrent in no listed format"
    ):
        publish(DateDialect(["D.M.YYYY"], strict_dates=True))
    assert not output_dir.exists()
    assert publish(DateDialect()).funnel["stays"] == 0
    run = publish(DateDialect(["D.M.YYYY", "YYYY-MM-DD hh:mm:ss"], strict_dates=True))
    assert_rows_equal(run.tables.outflows.select("time_step"), [(219,)])
    with pytest.raises(BadInputError, match="one year, month and day"):
        DateDialect(["yyyy-MM-dd"])


def test_export_writes_nothing_when_save_is_disabled(
    spark, year_files, stated, tmp_path
):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.glob("*"))
    run = model_inputs.export_model_inputs(spark, year_files, str(tmp_path), save=False)
    assert (
        not run.paths
        and not contents(tmp_path)
        and set(checkpoint_dir.glob("*")) == before
    )
    assert_rows_equal(run.tables.total_population, stated("total_population"))


def test_single_year_exports_overwrite_expected_paths_with_sorted_rows(spark, tmp_path):
    stay_days = {"RARE": [20000], "COMMON": [9, 10, 10, 100], "ALSO RARE": [5]}
    rows = [
        record("2016-03-01", days, crime1=crime, source_year=2018)
        for crime in stay_days
        for days in stay_days[crime]
    ]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    one_year.export_daily_hazard(
        spark, write_year_files(input_dir, rows[:1], [2018]), output_dir, 2018
    )
    exports = one_year.export_year(
        spark, write_year_files(input_dir, rows, [2018]), output_dir, 2018, 77
    )

    assert exports == (
        f"{output_dir}/admissions2018_77.csv",
        f"{output_dir}/transitions2018.csv",
    )
    assert read_exported_lines(exports.admissions) == (
        ("moNo", "crime", "moBin"),
        [["195", "ALSO RARE|D", "1"], ["195", "COMMON|D", "4"], ["195", "RARE|D", "1"]],
    )
    assert read_exported_lines(exports.daily_hazard) == (
        ("LOS", "transition", "CRIME"),
        [
            ["9", "0.25", "COMMON|D"],
            ["10", str(2 / 3), "COMMON|D"],
            ["100", "1.0", "COMMON|D"],
            ["5", "1.0", "ALSO RARE|D"],
            ["10950", "1.0", "RARE|D"],
        ],
    )


def test_load_resumes_after_interruption_and_overwrites_redelivered_years(
    spark, tmp_path, monkeypatch
):
    rows = [
        record(f"{year}-01-11", days)
        for year in (2001, 2002, 2003)
        for days in (10, 10, 0)
    ]
    input_dir = write_year_files(tmp_path / "in", rows, range(2001, 2004))
    output_dir = str(tmp_path / "out")
    (tmp_path / "in" / "inmates2002 (copy).csv").write_text("not a yearly file")

    write_line = load_years.files.write_line

    def fail_before_second_commit(spark, path, line):
        if "2002" in Path(path).name:
            raise InterruptedError
        write_line(spark, path, line)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load_years.files, "write_line", fail_before_second_commit)
        load_years.load_years(spark, input_dir, output_dir, years_per_commit=1)
    assert_rows_equal(
        load_years.summarize_loaded_years(spark, output_dir), [(2001, 3, 2, 1, 20)]
    )

    assert_rows_equal(
        load_years.read_loaded_stays(spark, output_dir).select("source_year"),
        [(2001,)] * 2,
    )
    committed_files = contents(f"{output_dir}/stays/source_year=2001")
    assert load_years.load_years(spark, input_dir, output_dir) == [2002, 2003]
    assert load_years.load_years(spark, input_dir, output_dir) == []

    write_year_files(
        Path(input_dir),
        [record("2002-01-11", 7), record("2003-01-11", 0)],
        [2002, 2003],
    )
    assert load_years.load_years(spark, input_dir, output_dir) == [2002, 2003]
    expected = [(2001, 3, 2, 1, 20), (2002, 1, 1, 1, 7), (2003, 1, 0, 0, 0)]
    assert_rows_equal(load_years.summarize_loaded_years(spark, output_dir), expected)
    assert spark.read.parquet(f"{output_dir}/stays").count() == 3
    assert contents(f"{output_dir}/stays/source_year=2001") == committed_files


def test_empty_year_is_loaded_with_zero_counts(spark, tmp_path):
    input_dir = write_year_files(tmp_path / "in", [], [2010])
    output_dir = str(tmp_path / "out [1]")
    assert load_years.load_years(spark, input_dir, output_dir) == [2010]
    assert_rows_equal(
        load_years.summarize_loaded_years(spark, output_dir), [(2010, 0, 0, 0, 0)]
    )


def test_part_file_rewritten_with_same_size_triggers_reload(spark, tmp_path):
    part_file = tmp_path / "inmates2010.csv" / "part.csv"
    output_dir = str(tmp_path / "out")
    for days, mtime in ((10, 1_600_000_000), (11, 1_600_000_060)):
        os.utime(write_record_file(part_file, [record(days=days)]), (mtime, mtime))
        assert load_years.load_years(spark, str(tmp_path), output_dir) == [2010]
    assert_rows_equal(
        load_years.summarize_loaded_years(spark, output_dir), [(2010, 1, 1, 1, 11)]
    )
    other_dialect = DateDialect(["D.M.YYYY"])
    assert load_years.load_years(
        spark, str(tmp_path), output_dir, dialect=other_dialect
    ) == [2010]


def test_rewriting_saved_admissions_preserves_source_files(spark, tmp_path):
    input_dir = tmp_path / "saved"
    input_dir.mkdir()
    (input_dir / "flow11.csv").write_text('moNo,crime,moBin\n1," A, ""B""|C",2\n')
    (input_dir / "flow22.csv").write_text("moNo,crime,moBin\n1,X|D,3\n-4,X|D,5\n")
    (input_dir / "flow notes.csv").write_text("not an export")
    assert_rows_equal(
        saved_exports.rewrite_saved_admissions(
            spark, str(input_dir), "flow", str(tmp_path / "new")
        ),
        [
            (11, "pre-trial", "prison", 2, 1, ' A, "B"|C'),
            (22, "pre-trial", "prison", 3, 1, "X|D"),
            (22, "pre-trial", "prison", 5, -4, "X|D"),
        ],
    )

    (input_dir / "flow33.csv").write_text("moNo,crime,moBin\nsoon,X|D,3\n")
    before = contents(input_dir)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        saved_exports.rewrite_saved_admissions(
            spark, str(input_dir), "flow", str(tmp_path / "newer")
        )
    with pytest.raises(AnalysisException, match="already exists"):
        saved_exports.rewrite_saved_admissions(
            spark, str(input_dir), "flow", str(input_dir)
        )
    assert contents(input_dir) == before


def test_quarantine_preserves_all_columns_of_rejected_records(
    spark, awkward_tables, tmp_path
):
    outputs = intake.quarantine_records(
        read_records(spark, awkward_tables), str(tmp_path)
    )
    rejected_sql = f"SELECT {', '.join(RECORDS_SCHEMA.names)}, outcome FROM interpreted WHERE outcome <> 'stay'"
    assert_rows_equal(outputs["quarantine"], select(awkward_tables, rejected_sql))
    assert_rows_equal(
        outputs["stays"], select(awkward_tables, "FROM result_of(clean_stays)")
    )

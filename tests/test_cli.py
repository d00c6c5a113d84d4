"""CLI tests, run in-process against the shared Spark session."""

import shutil

import pytest

from cohortflow.cli import STREAMS, main
from tests.support import assert_rows_equal, record, select, write_year_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a command with ``out`` as its destination and returns stdout."""

    def run_command(*args):
        assert main([*map(str, args), "--destination", str(tmp_path / "out")]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def years(tmp_path):
    rows = [record(), record("2011-05-06", None), record("2011-05-06", 0)]
    return write_year_files(tmp_path / "years", rows, [2010, 2011])


def list_output_files(tmp_path):
    return sorted(path.name for path in (tmp_path / "out").glob("[a-z]*"))


def test_publish_prints_cleaning_funnel_and_writes_tables(run, years, tmp_path):
    stdout = run("publish", "--input", years, "--years", "2010-2011", "--tag", "trial")
    assert "raw_rows: 3" in stdout and "stays: 2" in stdout
    assert list_output_files(tmp_path) == [
        "outflows",
        "total_population",
        "transitions",
    ]


def test_published_runs_are_checked_and_compared(spark, run, tmp_path, capsys):
    rows = [record("2018-01-11", days) for days in (365, 3650)]
    input_dir = write_year_files(tmp_path / "years", rows, [2018])
    published_dir = str(tmp_path / "out")
    for tag, cap in (("long", 360), ("short", 60)):
        run(
            "publish", "--input", input_dir, "--years", 2018, "--tag", tag, "--cap", cap
        )

    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "compare-runs",
                "long",
                "short",
                "--published",
                published_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path),
        [("THEFT|D", 66.0, 36.0, 2 / 60, 2 / 60, 0, 0, -1.0)],
    )

    assert main(["check-run", "long", "--published", published_dir]) == 0
    outflows_df = spark.read.parquet(f"{published_dir}/outflows/tag=short")
    outflows_df.write.mode("append").parquet(f"{published_dir}/outflows/tag=long")
    assert main(["check-run", "long", "--published", published_dir]) == 1
    assert "repeated_key" in capsys.readouterr().out


def test_missing_yearly_file_exits_with_error(spark, years, tmp_path, capsys):
    assert (
        main(["export", "--input", years, "--destination", str(tmp_path / "out")]) == 1
    )
    assert "inmates2000.csv is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("words", "count"),
    [
        ("export --years 2010 --no-save", 0),
        ("export --years 2010 --no-returns", 3),
        ("one-year --year 2011", 2),
        ("one-year --year 2011 --rates-only", 1),
        ("load-years", 2),
        (
            "load-years --strict-dates --date-format YYYY-MM-DD --date-format D/M/YYYY",
            2,
        ),
    ],
)
def test_jobs_on_yearly_files(run, years, tmp_path, words, count):
    run(*words.split(), "--input", years)
    assert len(list_output_files(tmp_path)) == count


def test_import_snapshots(run, tmp_path):
    csv_text = (
        ",compartment,total_population,time_step,crime_type\n0,prison,3,254,X|D\n"
    )
    (tmp_path / "total_population7.csv").write_text(csv_text)
    run("import-snapshots", "--input", tmp_path)
    assert list_output_files(tmp_path) == ["saved_populations.parquet"]


def test_reshape_admissions(run, tmp_path):
    (tmp_path / "saved7.csv").write_text("moNo,crime,moBin\n1,X|D,3\n")
    run("reshape-admissions", "--input", tmp_path, "--prefix", "saved")
    assert list_output_files(tmp_path) == ["export_id=7"]


@pytest.mark.parametrize(
    "job",
    "load-deliveries load-whole-files quarantine merge backfill refresh restamp".split(),
)
def test_jobs_on_tables(run, small_tables, tmp_path, job):
    run(job, "--tables", small_tables)
    assert list_output_files(tmp_path)


@pytest.mark.parametrize("job", STREAMS)
def test_streams_stop_when_caught_up(run, small_tables, tmp_path, job):
    source_table = (
        "record_updates" if "op" in STREAMS[job][1].names else "custody_records"
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_tables}/{source_table}.parquet", tmp_path / "inbox")
    run("stream", job, "--input", tmp_path / "inbox", "--tables", small_tables)
    assert list((tmp_path / "out").glob("*/version=0/_SUCCESS"))


def test_imported_years_can_be_queried(spark, run, years, tmp_path):
    (tmp_path / "minimums.csv").write_text("CRIME,MM\nTHEFT|D,1\n")
    minimums_args = ("--minimums", tmp_path / "minimums.csv")
    run("import-years", "--input", years, "--years", "2010-2011", *minimums_args)
    tables_dir = str(tmp_path / "out")
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "minimum_coverage",
                "--tables",
                tables_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [("THEFT|D", "listed", 1.0, 2, 1)]
    )


def test_query_without_output_path_prints_result(spark, small_tables, capsys):
    assert main(["query", "cleaning_funnel", "--tables", small_tables]) == 0
    [(stay_count,)] = select(small_tables, "SELECT count(*) FROM stays")
    assert f"|{stay_count}" in capsys.readouterr().out


def test_query_validates_parameter_names_and_types(
    spark, small_tables, tmp_path, capsys
):
    args = [
        "query",
        "top_offences",
        "--tables",
        small_tables,
        "--output",
        str(tmp_path / "top"),
    ]
    for invalid_param in ("cap=3", "limit=few"):
        assert main([*args, "--set", invalid_param]) == 1
        assert "takes {'limit': 500}" in capsys.readouterr().err
    assert main([*args, "--set", "limit=3"]) == 0
    assert spark.read.parquet(args[-1]).count() == 3

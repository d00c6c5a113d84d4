"""Test CSV reads and writes, versioned tables and the checkpoint directory."""

import gzip
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortflow.schemas import (
    FILE_COLUMNS,
    RECORDS_SCHEMA,
    REQUIRED_COLUMNS,
    TEXT,
    header_name,
    make_schema,
)
from cohortflow.session import CHECKPOINT_DIR_SETTING, materialize, get_checkpoint_dir
from cohortflow.sources import csv_files, files, yearly_files
from cohortflow.sources.csv_files import BadInputError, refusing_broken_files
from cohortflow.sources.versions import VersionedTable
from tests.support import (
    assert_rows_equal,
    make_df,
    record,
    settings,
    write_record_file,
    write_year_files,
)

SPECIAL_CHAR_TEXTS_STRATEGY = st.lists(
    st.text(" ,\"\\#\n\r\t'aé😀\x00", min_size=1), min_size=40, max_size=80
)
KNOWN_EDGE_CASES = [
    "#a",
    '"',
    '""',
    " ",
    "a\r\nb",
    "\r",
    "\\",
    'a\\"',
    "NULL",
    "\\N",
    "\ufeffa",
]
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "700"}
NO_SHRINKING = (Phase.explicit, Phase.generate)
FEW_EXAMPLES_SETTINGS = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, phases=NO_SHRINKING
)


@FEW_EXAMPLES_SETTINGS
@given(texts=SPECIAL_CHAR_TEXTS_STRATEGY)
@example(texts=KNOWN_EDGE_CASES)
def test_csv_export_round_trips_special_characters(spark, tmp_path_factory, texts):
    schema = make_schema(first=TEXT, last=TEXT)
    df = make_df(spark, [{"first": text, "last": text} for text in texts], schema)
    path = csv_files.write_csv(df, str(tmp_path_factory.mktemp("export")), "texts")
    assert_rows_equal(csv_files.read_csv(spark, path, schema), zip(texts, texts))


@pytest.mark.parametrize("reading", [{}, SMALL_PARTITION_CONF], ids=["small", "large"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@FEW_EXAMPLES_SETTINGS
@given(texts=SPECIAL_CHAR_TEXTS_STRATEGY)
@example(texts=KNOWN_EDGE_CASES)
def test_yearly_file_round_trips_special_characters(
    spark, tmp_path_factory, reading, ending, texts
):
    rows = [record(record_id=text, crime1=text, remarks=text) for text in texts]
    path = write_record_file(
        tmp_path_factory.mktemp("year") / "any.csv", rows, ending=ending
    )
    with settings(spark, reading):
        df = yearly_files.read_record_file(spark, path)
    assert_rows_equal(
        df.select("record_id", "crime1", "remarks"), zip(texts, texts, texts)
    )
    assert_rows_equal(df.select("class1"), [("D",)] * len(texts))


@pytest.mark.parametrize(
    "remark",
    [
        "one line",
        'looks like\nr9,RELEASED,""\n\n' + "," * 29 + "\nrecords",
        "many blocks\n" * 300,
    ],
    ids=["no breaks", "deceptive lines", "longer than a block"],
)
def test_reads_multiline_fields_across_split_boundaries(spark, tmp_path, remark):
    rows = [
        record(
            record_id=f"r{i}", source_year=2001 + i % 2, remarks=remark * (i % 7 == 0)
        )
        for i in range(100)
    ]
    input_dir = write_year_files(tmp_path, rows, [2001, 2002])
    with settings(spark, SMALL_PARTITION_CONF):
        df = yearly_files.scan_years(spark, input_dir, [2001, 2002])
        assert all(path.endswith(".csv") for path in df.inputFiles())
        columns = ["record_id", "source_year", "remarks"]
        assert_rows_equal(
            df.select(columns), [tuple(map(row.get, columns)) for row in rows]
        )


@pytest.mark.parametrize("name", ["inmates2010.csv", "inmates2010.csv/part-0.csv"])
def test_large_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path, name):
    rows = [
        record(record_id=f"r{i}", remarks='a, "b"' * (i % 7 == 0)) for i in range(100)
    ]
    write_record_file(tmp_path / name, rows)
    with settings(spark, SMALL_PARTITION_CONF):
        df = yearly_files.scan_years(spark, str(tmp_path), [2010])
        assert df.select(F.spark_partition_id()).distinct().count() > 8
        columns = ["record_id", "source_year", "remarks"]
        assert_rows_equal(
            df.select(columns), [tuple(map(row.get, columns)) for row in rows]
        )


def test_large_export_with_multiline_fields_is_read_in_parallel(spark, tmp_path):
    text_columns = (
        F.lit("a\nb" * (name == "crime1")).alias(header_name(name))
        for name in FILE_COLUMNS
    )
    source_df = spark.range(250_000, numPartitions=1).select("id", *text_columns)
    path = csv_files.write_csv(source_df, str(tmp_path), "records")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        df = yearly_files.read_record_file(spark, path).where(F.col("crime1") == "a\nb")
        actual = df.select("record_id", F.spark_partition_id().alias("task")).toArrow()
    assert sorted(map(int, actual["record_id"].to_pylist())) == list(range(250_000))
    assert max(Counter(actual["task"].to_pylist()).values()) <= 100_000


def test_export_respects_session_max_records_per_file(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "4"}):
        path = csv_files.write_csv(
            spark.range(10, numPartitions=1), str(tmp_path), "ids"
        )
    assert len(list(files.iter_data_files(spark, path))) == 3


@pytest.fixture(params=["one line", "two\nlines"])
def hundred(request, tmp_path):
    """Return raw CSV rows (header plus 100 records) and the remarks. The last may be multiline."""
    remarks = ["", "plain", "a, b"] * 33 + [request.param]
    rows = [
        record(record_id=f"r{i}", remarks=remark) for i, remark in enumerate(remarks)
    ]
    text = Path(write_record_file(tmp_path / "lines", rows)).read_text()
    return text.rstrip("\n").split("\n", 100), remarks


@pytest.mark.parametrize("crlf", [range(1), range(51), range(1, 101), range(0, 101, 2)])
def test_reads_mixed_line_endings_at_any_partition_size(spark, tmp_path, hundred, crlf):
    lines, remarks = hundred
    terminated_lines = (
        line + ("\r\n" if i in crlf else "\n") for i, line in enumerate(lines)
    )
    (tmp_path / "any.csv").write_bytes(f"{''.join(terminated_lines)}\n".encode())
    for read_conf in ({}, SMALL_PARTITION_CONF):
        with settings(spark, read_conf):
            df = yearly_files.read_record_file(spark, str(tmp_path / "any.csv"))
            expected = [(f"r{i}", remark) for i, remark in enumerate(remarks)]
            assert_rows_equal(df.select("record_id", "remarks"), expected)


# Synthetic corruptions, each applied to a single CSV record.
LINE_CORRUPTIONS = {
    "unclosed quote": lambda line: line.replace("THEFT", '"THEFT'),
    "unclosed last field": lambda line: line + '"see notes',
    "stray quote": lambda line: line.replace("THEFT", 'BLADE 5"'),
    "two stray quotes": lambda line: line.replace("THEFT", 'THE "FT"'),
    "text after a quote": lambda line: line.replace("THEFT", '"THE"FT'),
    "bare comma": lambda line: line.replace("THEFT", "THEFT, GRAND"),
    "cut short": lambda line: line[:-1],
    "spaces": lambda line: "   ",
}


@pytest.mark.parametrize("damage", LINE_CORRUPTIONS)
def test_rejects_malformed_file_even_when_all_columns_are_pruned(
    spark, tmp_path, hundred, damage
):
    lines, path = hundred[0], tmp_path / "a b.csv"
    lines[13] = LINE_CORRUPTIONS[damage](lines[13])
    path.write_text("\n".join(lines))
    with pytest.raises(BadInputError, match="a b.csv has") as exc_info:
        with settings(spark, SMALL_PARTITION_CONF), refusing_broken_files():
            yearly_files.read_record_file(spark, str(path)).count()
    assert "RELEASED" not in str(exc_info.value)


def test_yearly_files_resolve_columns_by_header_name(spark, awkward, tmp_path):
    rows = awkward["custody_records"]
    years = range(2000, 2021)
    input_dir = write_year_files(tmp_path / "a folder [1]", rows, [1999, *years])
    expected = [
        tuple(
            row[f.name] or "" if f.dataType == TEXT else row[f.name]
            for f in RECORDS_SCHEMA
        )
        for row in rows
        if row["source_year"] in years
    ]
    df = yearly_files.scan_years(spark, input_dir)
    assert df.dtypes == make_df(spark, []).dtypes
    assert_rows_equal(df, expected)
    assert yearly_files.list_available_years(spark, input_dir) == [1999, *years]


def test_missing_columns_are_null_and_duplicate_headers_use_first_column(
    spark, tmp_path
):
    path = tmp_path / "inmates2001.csv"
    write_record_file(path, [record(extra="LATER")], [*REQUIRED_COLUMNS, "extra"])
    path.write_text("\ufeff" + path.read_text().replace("extra", "crime1"), "utf-8")
    df = yearly_files.read_record_file(spark, str(path))
    assert_rows_equal(
        df.select("source_year", "crime1", "crime2", "dob"), [(2001, "THEFT", "", None)]
    )


def test_reads_compressed_part_files(spark, tmp_path):
    csv_bytes = Path(write_record_file(tmp_path / "plain.csv", [record()])).read_bytes()
    (tmp_path / "inmates2010.csv").mkdir()
    (tmp_path / "inmates2010.csv" / "part.csv.gz").write_bytes(gzip.compress(csv_bytes))
    df = yearly_files.scan_years(spark, str(tmp_path), [2010])
    assert_rows_equal(df.select("source_year", "crime1"), [(2010, "THEFT")])


def test_mismatched_part_file_header_fails_instead_of_swapping_columns(spark, tmp_path):
    year_dir = tmp_path / "inmates2010.csv"
    for part in ("a", "b"):
        write_record_file(year_dir / f"{part}.csv", [record(record_id=part)])
    df = yearly_files.scan_years(spark, str(tmp_path), [2010])
    assert_rows_equal(df.select("record_id", "source_year"), [("a", 2010), ("b", 2010)])

    write_record_file(year_dir / "c.csv", [record()], FILE_COLUMNS[::-1])
    with pytest.raises(Exception, match="header does not conform"):
        yearly_files.scan_years(spark, str(tmp_path), [2010]).select("crime1").collect()


@pytest.mark.parametrize(
    ("lines", "fault"),
    [
        ("A|B,1\nA|B,1", "more than once"),
        ("A|B,life", "not a number"),
        ("A|B,", "not a number"),
        ("A|B,NaN", "not a number"),
        ("A|B,30D", "not a number"),
        ("A|B,5f", "not a number"),
        ("A|B,Infinity", "not a number"),
    ],
)
def test_rejects_invalid_lookup(spark, tmp_path, lines, fault):
    path = tmp_path / "minimums.csv"
    path.write_text(f"CRIME,MM\nFINE|E,0\n{lines}\n")
    with pytest.raises(BadInputError, match=fault):
        csv_files.read_minimums_csv(spark, str(path))


def test_lookup_preserves_keys_and_values(spark, tmp_path):
    path = tmp_path / "minimums.csv"
    path.write_text('CRIME,MM\n A|B,0\n"""É"", X|C",1.5\nA|B,100\n', "utf-8")
    expected = [(" A|B", 0.0), ('"É", X|C', 1.5), ("A|B", 100.0)]
    assert_rows_equal(csv_files.read_minimums_csv(spark, str(path)), expected)


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table [1]"))
    assert table.latest(like=spark.range(1)).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.latest()

    table.append(spark.range(1))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert table.versions() == [0]
    assert table.append(spark.range(5, 6)) == 1
    assert_rows_equal(table.latest(), [(5,)])
    assert_rows_equal(table.latest(before=1), [(0,)])


def test_checkpoint_dir_setting_is_used_and_required_on_a_cluster(spark):
    configured_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    assert Path(get_checkpoint_dir(spark)).parent == configured_dir

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_registers_only_its_own_directory_for_cleanup(spark, monkeypatch):
    cleanup_paths = []
    monkeypatch.setattr(
        files, "remove_at_exit", lambda _, path: cleanup_paths.append(Path(path))
    )
    existing_paths = set(Path(get_checkpoint_dir(spark)).glob("*"))
    assert_rows_equal(materialize(spark.range(2)), [(0,), (1,)])
    assert (
        len(cleanup_paths) == 1
        and set(cleanup_paths)
        == set(Path(get_checkpoint_dir(spark)).glob("*")) - existing_paths
    )


def test_materialize_eagerly_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in disk_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    materialized_df = materialize(spark.range(99).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files and materialized_df.count() == 99

"""Tests for delivery ingestion and auditing against a character-by-character reference parser."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortflow.jobs.intake import load_deliveries, load_valid_files
from cohortflow.operators.cleaning import clean_stays
from cohortflow.plans import quality
from cohortflow.schemas import (
    COMMITMENT_COLUMNS,
    DATE_COLUMNS,
    REQUIRED_COLUMNS,
    header_name,
)
from cohortflow.sources.tables import TABLE_SCHEMAS, read_table
from tests.brute_force import day_of, fields_of
from tests.support import assert_rows_equal, make_df, collect_tuples

EXPECTED_FILE_YEARS = {f"inmates{year}.csv": year for year in range(2000, 2021)}


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_delivered_files(data_dir):
    """Yield each file's delivery ID, name, header and fields by line number (None if malformed)."""
    lines_by_file = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/record_lines.parquet").to_pylist():
        lines_by_file[row["delivery_id"], row["file_name"]][row["line_no"]] = fields_of(
            row["line_text"]
        )
    for (delivery_id, file_name), fields_by_line in lines_by_file.items():
        header = fields_by_line.pop(1, None) or []
        data_lines = {
            n: fields if fields and len(fields) == len(header) else None
            for n, fields in fields_by_line.items()
        }
        yield delivery_id, file_name, header, data_lines


def test_loads_valid_lines_and_rejects_malformed_lines(spark, data_dir, tmp_path):
    expected_records, expected_rejected = [], []
    for delivery_id, file_name, header, lines in parse_delivered_files(data_dir):
        for line_no, fields in (
            lines.items() if file_name in EXPECTED_FILE_YEARS else ()
        ):
            if fields is None:
                expected_rejected.append((delivery_id, file_name, line_no))
                continue
            first_field_by_header = dict(zip(header[:0:-1], fields[:0:-1]))
            raw_values = {
                column: first_field_by_header.get(header_name(column))
                for column in COMMITMENT_COLUMNS
            }
            values = [
                day_of(text) if c in DATE_COLUMNS else text
                for c, text in raw_values.items()
            ]
            expected_records.append(
                (
                    delivery_id,
                    EXPECTED_FILE_YEARS[file_name],
                    line_no,
                    fields[0],
                    *values,
                )
            )
    assert expected_records and expected_rejected

    tables = load_deliveries(read_table(spark, data_dir, "record_lines"), str(tmp_path))
    assert_rows_equal(tables["records"], expected_records)
    assert_rows_equal(
        tables["rejected"].select("delivery_id", "file_name", "line_no"),
        expected_rejected,
    )
    assert 0 < clean_stays(tables["records"]).count() < len(expected_records)


def test_audit_reports_first_failed_check_per_file(spark, data_dir):
    report = {}
    for delivery_id, file_name, header, lines in parse_delivered_files(data_dir):
        for expected_file in EXPECTED_FILE_YEARS:
            report.setdefault((delivery_id, expected_file), ("missing", 16, 0, 0))
        missing_column_count = len(
            set(map(header_name, REQUIRED_COLUMNS)) - set(header[1:])
        )
        bad_line_count = list(lines.values()).count(None)
        checks = {
            "unexpected": file_name not in EXPECTED_FILE_YEARS,
            "bad_header": missing_column_count,
            "bad_lines": bad_line_count,
        }
        status = next((check for check, failed in checks.items() if failed), "ok")
        report[delivery_id, file_name] = (
            status,
            missing_column_count,
            len(lines),
            bad_line_count,
        )
    expected_rows = [key + findings for key, findings in report.items()]
    assert_rows_equal(quality.audit_record_files(spark, data_dir), expected_rows)


def test_file_load_is_all_or_nothing_regardless_of_line_endings(
    spark, data_dir, tmp_path
):
    rows = pq.read_table(f"{data_dir}/record_lines.parquet").to_pylist()
    empty_line_keys = {
        (r["delivery_id"], r["file_name"], r["line_no"])
        for r in rows
        if not r["line_text"]
    }
    stays_df = clean_stays(quality.scan_years(spark, data_dir))
    stays = collect_tuples(
        stays_df.select("delivery_id", "source_year", "crime_type", "los_days")
    )
    expected_report, expected_rejected = [], []
    for delivery_id, file_name, header, lines in parse_delivered_files(data_dir):
        if file_name not in EXPECTED_FILE_YEARS:
            continue
        non_empty_lines = [
            fields
            for n, fields in lines.items()
            if (delivery_id, file_name, n) not in empty_line_keys
        ]
        missing_columns = set(map(header_name, REQUIRED_COLUMNS)) - set(header[1:])
        file_stays = [
            stay[2:]
            for stay in stays
            if stay[:2] == (delivery_id, EXPECTED_FILE_YEARS[file_name])
        ]
        outcome = (
            "loaded",
            len(non_empty_lines),
            len(file_stays),
            len(dict(file_stays)),
            sum(days for _, days in file_stays),
        )
        if missing_columns or None in non_empty_lines:
            outcome = ("bad_header" if missing_columns else "bad_lines", 0, 0, 0, 0)
            expected_rejected.append((delivery_id, file_name, outcome[0]))
        expected_report.append((delivery_id, EXPECTED_FILE_YEARS[file_name], *outcome))
    assert 0 < len(expected_rejected) < len(expected_report)

    rows += [
        row | {"line_no": 10**6, "line_text": ""} for row in rows if row["line_no"] == 1
    ]
    mixed_ending_rows = [
        row | {"line_text": row["line_text"] + "\r" * (row["line_no"] % 2)}
        for row in rows
    ]
    tables = load_valid_files(
        make_df(spark, mixed_ending_rows, TABLE_SCHEMAS["record_lines"]), str(tmp_path)
    )
    assert_rows_equal(tables["report"], expected_report)
    assert_rows_equal(
        tables["refused"].select("delivery_id", "file_name", "reason"),
        expected_rejected,
    )
    assert tables["stays"].count() == sum(row[4] for row in expected_report)

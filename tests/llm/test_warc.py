"""WARC round-trip tests, including payloads with embedded fake records."""

import base64
import gzip
import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries, tasks, warc_reader, warc_writer
from tests.llm.support import EDGE_CASE_TEXTS, read_stored_rows, make_df_from_tuples
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-LENGTH:{len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def reference_warc_records(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize(("block_bytes", "min_bytes"), [(1 << 20, 0), (700, 4)])
def test_round_trips_edge_case_pages(spark, tmp_path, block_bytes, min_bytes):
    fake_records = [
        record(b"inner") * 40,
        record(b"ends with its host")[:-4],
        b"WARC/1.1\r\n\r\n\r\n",
    ]
    payloads = [
        *EDGE_CASE_TEXTS,
        *(fake_record.decode() for fake_record in fake_records),
    ] * 3
    pages = [(9 - i, f"http://a.example/é{i}", html) for i, html in enumerate(payloads)]
    pages += [
        (100, None, "no address"),
        (101, "http://a.example/\r\nContent-Length: 0", "split"),
    ]
    pages_df = make_df_from_tuples(
        spark, PAGES_SCHEMA, [*pages, pages[3], (None, "", "no id")]
    ).withColumn("sha1", F.lit(1))
    warc_writer.write_archives(
        pages_df.repartition(3), str(tmp_path / "a [1]%"), min_bytes
    )
    records_df = warc_reader.read_archives(spark, str(tmp_path / "a [1]%"), block_bytes)
    actual = sorted(warc_reader.extract_captured_pages(records_df).collect())
    assert records_df.count() == len(pages)
    assert [row[:5] for row in actual] == list(reference_warc_records(pages, min_bytes))
    for row, (_, url, html) in zip(actual, sorted(pages)):
        assert row.url == (url or "about:blank").replace("\r\n", "%0D%0A")
        assert row.payload == (
            None if row.record_type == "revisit" else (html or "").encode()
        )


def test_embedded_records_are_candidates_but_skipped_in_plain_and_gzip_files(
    spark, tmp_path
):
    expected = []
    for name, encode in (
        ("a.warc", bytes),
        ("b.warc.gz", lambda data: gzip.compress(data, 0)),
    ):
        blocks = [b"first", encode(record(b"decoy")) * 9, b"", bytes(range(256))]
        members = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(members))
        offsets = itertools.accumulate(map(len, members), initial=0)
        expected += [
            (offset, "two lines", block) for offset, block in zip(offsets, blocks)
        ]
    (tmp_path / "empty.warc").touch()
    records_df = warc_reader.read_archives(spark, str(tmp_path), 64)
    assert_rows_equal(records_df.select("offset", "headers.note", "block"), expected)
    candidates_df = warc_reader.find_candidate_records(
        tasks.list_file_blocks(spark, str(tmp_path), 64), 64
    )
    assert candidates_df.count() == 2 * (4 + 9)


def test_truncated_record_is_reported_in_strict_and_lenient_modes(spark, tmp_path):
    valid_record = record(b"whole")
    (tmp_path / "cut.warc").write_bytes(valid_record + record(b"cut short")[:-6])
    with pytest.raises(
        Exception,
        match=f"cut.warc has no whole WARC record at byte {len(valid_record)}",
    ):
        warc_reader.read_archives(spark, str(tmp_path)).collect()
    multi_block_df = warc_reader.read_archives(spark, str(tmp_path), 50, strict=False)
    assert_rows_equal(
        multi_block_df.select("offset", "block"),
        [(0, b"whole"), (len(valid_record), None)],
    )
    single_block_df = warc_reader.read_archives(spark, str(tmp_path), strict=False)
    assert_rows_equal(
        single_block_df.select("offset", "block"),
        [(0, b"whole"), (len(valid_record), None)],
    )


def test_round_trips_sample_pages(spark, sample_tables):
    pages = read_stored_rows(sample_tables, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.archive_pages(spark, sample_tables), reference_warc_records(pages)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc_writer.write_archives(
        make_df_from_tuples(spark, PAGES_SCHEMA, []), str(tmp_path / "none")
    )
    assert_rows_equal(warc_reader.read_archives(spark, str(tmp_path / "none")), [])

"""Tests for the corpus operator CLI, run in-process against the shared Spark session."""

from cohortflow.llm.__main__ import main
from cohortflow.llm.queries import URL_RULES
from tests.llm.support import read_stored_rows
from tests.llm.test_url_filters import reference_url_verdict
from tests.support import assert_rows_equal


def test_writes_query_result_as_parquet(spark, sample_tables, tmp_path):
    main(
        [
            "filter_urls",
            "--tables",
            sample_tables,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    pages = read_stored_rows(sample_tables, "pages", "page_id", "url")
    expected = [
        (page_id, *reference_url_verdict(url, URL_RULES)) for page_id, url in pages
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "verdicts")), expected)

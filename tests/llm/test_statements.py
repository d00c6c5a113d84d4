"""Test corpus queries against their DuckDB SQL equivalents on sample data plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow.llm import queries, statements
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, collect_tuples

# Synthetic URLs for testing.
EDGE_CASE_URLS = [
    None,
    "example.net/en/",
    "https://WWW.Example.NET/en/a?next=http://example.org/fr/",
    "https://notexample.net/en/",
    "https://example.net",
    "ftp://a.b.example.com/de/#top",
    "https://Ünï.org/fr/",
]


@pytest.fixture(scope="module")
def corpus(sample_tables, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\vWords",
        "NAÏVE 😀\x00 END",
    ]
    edge_case_rows = [
        {"doc_id": -n, "page_id": -n, "text": text, "html": text, "url": url}
        for n, (text, url) in enumerate(zip(texts, EDGE_CASE_URLS * 3), start=1)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name in ("documents", "pages"):
        sample_table = pq.read_table(f"{sample_tables}/{table_name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_case_rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            corpus_dir / f"{table_name}.parquet",
        )
    return corpus_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.filter_urls, statements.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.archive_pages, statements.ARCHIVED_PAGES_SQL, id="archives"
        ),
        pytest.param(
            queries.link_near_copies, statements.NEAR_COPY_CLASSES_SQL, id="near_copies"
        ),
    ],
)
def test_query_matches_duckdb_sql(spark, corpus, query, statement):
    connection = duckdb.connect()
    for path in corpus.iterdir():
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = pa.table(connection.sql(statement))
    actual = query(spark, str(corpus)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))

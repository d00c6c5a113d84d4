"""Test the corpus pipeline on synthetic documents, one for each case a stage must handle."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm.corpus import SCHEMAS
from cohortflow.session import materialize
from tests.llm.support import random_words, make_df_from_tuples
from tests.support import assert_rows_equal, collect_tuples

RNG = random.Random(0)
CLEAN, COPIED, LEAKY, PRIVATE, ITEM = (
    " ".join(random_words(RNG, n)) for n in (30_000, 200, 90, 90, 25)
)
EMAIL_ADDRESS = "made.up@mail.example.org"
TEXTS = {
    1: CLEAN,
    2: COPIED.upper(),
    3: COPIED,
    4: COPIED,
    5: f"{COPIED} and more",
    6: f"{LEAKY} {ITEM}",
    7: f"{PRIVATE} {EMAIL_ADDRESS}",
    8: None,
    9: "",
}
ROWS = [
    (doc_id, text, None, None, text and len(text) or None)
    for doc_id, text in TEXTS.items()
]
DIRTY_ROWS = [*ROWS, ROWS[6], (None, *ROWS[6][1:])]


def write_corpus(spark, output_dir, rows):
    for table_name, table_rows in (("documents", rows), ("benchmark", [(1, ITEM)])):
        make_df_from_tuples(spark, SCHEMAS[table_name], table_rows).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), DIRTY_ROWS)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", {2, 8, 9}),
        ("near_duplicates", {4, 5}),
        ("decontamination", {6}),
        ("pii", set()),
    ],
)
def test_stage_handles_dirty_rows_and_preserves_schema(spark, folder, stage, dropped):
    extra_cols = (
        F.lit(1).alias(name)
        for name in ("row", "kept", "component_id", "n_replaced", "a.b")
    )
    docs_df = make_df_from_tuples(spark, SCHEMAS["documents"], DIRTY_ROWS).select(
        "*", *extra_cols
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    rows = sorted(collect_tuples(result_df))
    assert [row[0] for row in rows] == sorted(TEXTS.keys() - dropped)
    changed_rows = [row for row in rows if row != (*ROWS[row[0] - 1], 1, 1, 1, 1, 1)]
    assert [row[0] for row in changed_rows] == [7] * (stage == "pii")
    assert all(
        EMAIL_ADDRESS not in row[1] and row[4] == len(row[1]) for row in changed_rows
    )


def test_pipeline_packs_only_retained_documents_with_pii_replaced(spark, folder):
    retained_df = make_df_from_tuples(
        spark, SCHEMAS["documents"], [ROWS[0], ROWS[2], ROWS[6]]
    )
    pseudonymized_df = materialize(
        corpus_pipeline.replace_personal_data(spark, retained_df, folder)
    )
    expected = collect_tuples(
        corpus_pipeline.pack_sequences(spark, pseudonymized_df, folder)
    )
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected)
    assert sorted(expected) != sorted(
        collect_tuples(corpus_pipeline.pack_sequences(spark, retained_df, folder))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])

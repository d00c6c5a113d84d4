"""Tests for per-document token counts against a sequential scan of the token files."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.token_counts import count_tokens
from tests.support import assert_rows_equal

END_TOKEN_ID = 0x0101


def reference_token_counts(file_name, token_ids):
    ordinal = start = 0
    for position, token_id in enumerate(token_ids):
        if token_id == END_TOKEN_ID:
            yield file_name, ordinal, start, position - start, True
            ordinal, start = ordinal + 1, position + 1
    if start < len(token_ids):
        yield file_name, ordinal, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_counts_tokens_across_block_and_segment_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    tokens_by_file = {
        "mixed.bin": random.Random(0).choices(
            [END_TOKEN_ID, 0x0100, 0x0001], [1, 4, 4], k=300
        ),
        "one long.bin": [5] * 200 + [END_TOKEN_ID],
        "unterminated.bin": [END_TOKEN_ID, 5, 5],
        "no separator.bin": [5] * 30,
        "empty documents.bin": [END_TOKEN_ID] * 14,
        "empty.bin": [],
    }
    for name, token_ids in tokens_by_file.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(
        spark, str(tmp_path), END_TOKEN_ID, dtype, block_tokens, segment_blocks=3
    )
    expected = [
        row
        for name, token_ids in tokens_by_file.items()
        for row in reference_token_counts(name, token_ids)
    ]
    assert_rows_equal(
        counts_df.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_empty_directory_returns_no_rows_and_truncated_token_raises(spark, tmp_path):
    assert_rows_equal(count_tokens(spark, str(tmp_path), END_TOKEN_ID), [])
    (tmp_path / "cut.bin").write_bytes(b"\x01\x01\x05")
    with pytest.raises(Exception, match="cut.bin ends within a token"):
        count_tokens(spark, str(tmp_path), END_TOKEN_ID)

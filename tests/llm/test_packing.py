"""Test tokenization against the reference tokenizer and that packing round-trips exactly."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortflow.llm import packing, queries, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    make_df_from_tuples,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0    　a7é😀.\x00", "'s", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(ids_of, texts):
    encoded = tokens.encoder(tokens.default_vocabulary_path()).encode(
        pa.array(texts, pa.string()), 1
    )
    rows = np.split(encoded.values, encoded.offsets[1:-1])
    assert [row.tolist() for row in rows] == list(map(ids_of, texts))


def test_rejects_vocabulary_with_tokens_that_can_span_chunks():
    unsupported_path = tokens.default_vocabulary_path().replace(
        "byte_bpe_50k", "word_bpe_49k"
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        tokens.CachingEncoder(unsupported_path, False)


@DETERMINISTIC_SETTINGS
@given(lengths=st.lists(st.integers(1, 16), max_size=80))
def test_shortest_pack_first_matches_greedy_reference(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        if not pack_lengths or pack_lengths[0] + length > 16:
            pack_lengths.insert(0, 0)
        pack_lengths[0] += length
    patterns = packing.shortest_pack_first(Counter(lengths), 16)
    assert sorted(p.filled for p in patterns for _ in range(p.count)) == sorted(
        pack_lengths
    )
    assigned_lengths = [
        n
        for p in patterns
        for n, repeats in p.contents
        for _ in range(repeats * p.count)
    ]
    assert sorted(assigned_lengths) == sorted(lengths)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(0)
    random_texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(80)]
    texts = dict(
        enumerate(
            [*random_texts, *EDGE_CASE_TEXTS, *["same length"] * 60, " a" * 63],
            start=-3,
        )
    )
    chunks_df = packing.tokenize_and_chunk(
        make_dirty_documents(spark, texts, "length", "ids"), max_tokens=64
    )
    packed_df = packing.pack_pieces(chunks_df.selectExpr("*", "'kept' AS rank"), 64)
    assembled = collect_tuples(packing.assemble_sequences(packed_df))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assembled
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in sequences.values()} <= {1, 2, 4, 8, 16, 32, 64}
    restored = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        assert (chunk.doc_tokens, chunk.rank) == (
            len(ids_of(texts[chunk.doc_id])),
            "kept",
        )
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    repartitioned_df = packing.pack_pieces(chunks_df.repartition(5), 64)
    assert_rows_equal(repartitioned_df, collect_tuples(packed_df.drop("rank")))


def test_sample_data_packs_contiguously_with_minimal_padding(
    spark, sample_tables, ids_of
):
    texts = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    sequence_lengths = Counter()
    for chunk in (
        queries.pack_documents(spark, sample_tables).orderBy("offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    empty_df = packing.pack_pieces(
        packing.tokenize_and_chunk(make_documents(spark, []))
    )
    assert_rows_equal(packing.assemble_sequences(empty_df), [])
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        packing.pack_pieces(
            make_df_from_tuples(
                spark, "doc_id long, start long, length long", [(1, 0, 9)]
            ),
            8,
        )

"""Encode batches of texts as token ids, using a byte-level BPE file from ``tokenizers``."""

import os
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortflow.llm.arrays import Ragged, is_space

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 100_000
CHUNKS_PER_TEXT = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character, from U+0085 to U+3000.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Find text boundaries and starts of whitespace runs, which no byte-level token can span."""
    data = texts.values
    space_mask = is_space(texts.values)
    splits = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    after_multibyte = splits[data[splits - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = True
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as tokenizing whole texts, but encodes each distinct word only once.

    Texts are split into chunks (a word and its leading whitespace) whose ids do not depend on
    their neighbours. The ids of up to :data:`MAX_CACHED_CHUNKS` chunks are cached across batches.
    """

    def __init__(self, vocabulary: str, specials_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        has_rstrip = any(token.rstrip for token in special_tokens.values())
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
            or has_rstrip
        ):
            raise ValueError(f"{vocabulary} is not a plain byte-level BPE vocabulary")
        # Byte-level token strings have one character per byte, except for special tokens.
        token_strings = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, token_strings), np.int64)
        for token_id, token in special_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._known = pa.array([], pa.binary())
        self._known_ids = Ragged(np.empty(0, "<u4"), np.zeros(1, np.int64))

    def _with_new(self, chunks: pa.Array) -> Ragged:
        """Return the ids of the cached chunks, followed by the ids of ``chunks``.

        To save tokenizer calls, chunks are concatenated wherever they would be split apart again.
        """
        joined = Ragged.of_bytes(chunks)
        cached_ids = self._known_ids
        boundaries = _find_chunk_boundaries(
            Ragged(joined.values, joined.offsets[[0, -1]])
        )
        forced_splits = np.append(joined.offsets[::CHUNKS_PER_TEXT], joined.offsets[-1])
        splits = np.union1d(
            np.setdiff1d(joined.offsets, boundaries, assume_unique=True), forced_splits
        )
        texts = Ragged(joined.values, splits).to_binary().cast(pa.string()).to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), "<u4"
        )
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), joined.offsets[1:], side="right"
        )
        ends += len(cached_ids.values)
        return Ragged(
            np.append(cached_ids.values, ids), np.append(cached_ids.offsets, ends)
        )

    def encode(self, column: pa.Array, end_id: int) -> Ragged:
        """Encode each valid UTF-8 text and append ``end_id``. A null text yields only ``end_id``."""
        texts = Ragged.of_bytes(column)
        n_cached = len(self._known)
        boundaries = _find_chunk_boundaries(texts)
        chunks = pa.concat_arrays(
            [self._known, Ragged(texts.values, boundaries).to_binary()]
        )
        dict_encoded = pc.dictionary_encode(chunks)
        chunk_token_ids = self._with_new(dict_encoded.dictionary[n_cached:])
        if len(dict_encoded.dictionary) <= MAX_CACHED_CHUNKS:
            self._known, self._known_ids = dict_encoded.dictionary, chunk_token_ids
        ids = chunk_token_ids.take(dict_encoded.indices.to_numpy()[n_cached:])
        offsets = ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        terminated_ids = np.insert(ids.values, offsets[1:], end_id)
        return Ragged(terminated_ids, offsets + np.arange(len(offsets)))


@lru_cache(maxsize=1)
def encoder(vocabulary: str, specials_as_text: bool = False) -> CachingEncoder:
    """Return this worker's encoder. It is single-threaded, since Spark already uses every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(vocabulary, specials_as_text)

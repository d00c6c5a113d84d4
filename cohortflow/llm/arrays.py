"""Vectorized NumPy helpers for text batches, so that tasks avoid looping over bytes or words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch's intermediate arrays use roughly 40 times as much memory as its text.
BATCH_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values for which ``mask`` is true."""
        return Ragged.of_lengths(self.values[mask], self.count(mask))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value in each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    lengths = lengths.astype(np.int64, copy=False)
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(change_mask(values))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based codes in order of first appearance, using exact equality."""
    if isinstance(values, np.ndarray) and values.dtype.kind == "V":
        buffers = [None, pa.py_buffer(values.view(np.uint8))]
        values = pa.Array.from_buffers(pa.binary(values.itemsize), len(values), buffers)
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by :func:`factorize`."""
    return run_starts(np.maximum.accumulate(codes))[codes]


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the fixed-width ``dtype`` value at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte slice, reading eight bytes at a time."""
    chunks = sliding_byte_view(data, "<u8")
    hashes = mix64(chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    if len(long_slices):
        tail_counts = (lengths[long_slices] - 1) // 8
        slice_ids = np.repeat(long_slices, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            chunks[starts[slice_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        tail_hashes = mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_slices] += np.add.reduceat(
            tail_hashes, np.cumsum(tail_counts) - tail_counts
        )
    return mix64(hashes + lengths.astype(np.uint64))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII uppercase letters."""
    return data - np.uint8(ord("A")) < 26


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split on whitespace and return the words' byte offsets, grouped by text, and byte lengths."""
    in_word = ~is_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths

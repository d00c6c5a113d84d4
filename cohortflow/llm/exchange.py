"""Shuffle many small records as packed binary columns, with one row per batch and bucket.

A Spark row has tens of bytes of overhead, several times the size of a hash and a position.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from cohortflow.llm.arrays import (
    Ragged,
    change_mask,
    factorize,
    first_occurrence_indices,
    release_memory,
    run_starts,
)

KEYS_PER_BUCKET = 2 << 20


def packed_schema(*columns: str) -> str:
    """Return the schema of the rows that :func:`pack_buckets` produces for these columns."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in columns)])


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of binary columns per bucket, preserving their order."""
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    starts = run_starts(downcast_buckets[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: Ragged(values[order], offsets).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def unpack_column(rows: pa.Table, column: str, dtype: str) -> np.ndarray:
    """Unpack one column of a bucket's rows into a flat array with one value per record."""
    return Ragged.of_bytes(rows[column]).values.view(dtype)


class DuplicateKeyFinder:
    """Finds the records whose 64-bit key occurs more than once in the corpus, in one shuffle.

    A key that repeats within a batch is settled there: one record goes to the key's bucket, and the
    others, marked as repeats, to any. So no bucket gets a frequent key more than once a batch.
    Buckets compare 31 more bits of the key, so about one unique key in a thousand passes as well.
    """

    def __init__(self, expected_keys: float, columns: Mapping[str, str]) -> None:
        self.buckets = max(1, math.ceil(expected_keys / KEYS_PER_BUCKET))
        self.columns = dict(columns)
        self.schema = packed_schema("tags", *columns)

    @staticmethod
    def tag(keys: np.ndarray) -> np.ndarray:
        """Return the 31-bit fingerprints used to compare keys within a bucket."""
        return keys.astype(np.uint32) >> 1

    def send(self, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack a batch's records for the shuffle. A bit after the tag flags known duplicates."""
        codes = factorize(keys)
        indices = np.arange(len(keys))
        is_duplicate = np.bincount(codes)[codes] > 1
        high_bits = (keys >> np.uint64(32)).astype(np.int64)
        round_robin = high_bits[:1] + (indices >> 12)
        buckets = (
            np.where(first_occurrence_indices(codes) == indices, high_bits, round_robin)
            % self.buckets
        )
        tags = self.tag(keys) << 1 | is_duplicate
        cast_columns = {
            name: columns[name].astype(dtype) for name, dtype in self.columns.items()
        }
        return pack_buckets(buckets, tags=tags, **cast_columns)

    def receive(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """Return a bucket's duplicate records in the order sent, each with its ``tag``."""
        tags = unpack_column(rows, "tags", "u4")
        sort_buffer = np.empty((len(tags), 2), "<u4")
        indices, sorted_tags = sort_buffer.T
        indices[:], sorted_tags[:] = np.arange(len(tags), dtype="u4"), tags >> 1
        sort_buffer.view("<u8").ravel().sort()
        matches_previous = ~change_mask(sorted_tags)
        is_duplicate = (tags & 1).astype(bool)
        is_duplicate[indices[matches_previous | np.roll(matches_previous, -1)]] = True
        duplicates = {
            name: unpack_column(rows, name, dtype)[is_duplicate]
            for name, dtype in self.columns.items()
        }
        release_memory()
        return {"tag": tags[is_duplicate] >> 1, **duplicates}

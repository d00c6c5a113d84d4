"""Split texts into super-k-mers, so that identical byte windows are shuffled to the same bucket.

A window's minimizer, or anchor, is its half-width substring with the smallest hash (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Identical windows have
the same minimizer, and adjacent windows usually do too. A super-k-mer is a run of consecutive
windows that share a minimizer.
"""

from typing import NamedTuple

import numpy as np

from cohortflow.llm import arrays
from cohortflow.llm.arrays import Ragged


class SuperKmers(NamedTuple):
    """The start offset, window count and minimizer hash of each super-k-mer."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def locate(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the text containing each super-k-mer and its offset in that text."""
        text_indices = np.searchsorted(texts.offsets, self.starts, side="right") - 1
        return text_indices, self.starts - texts.offsets[text_indices]


def max_windows_per_super_kmer(width: int) -> int:
    """Return the maximum number of windows in a super-k-mer. The average is half of this."""
    return width // 2 + 1


def find_super_kmers(texts: Ragged, width: int) -> SuperKmers:
    """Return the super-k-mers covering every ``width``-byte window that lies within one text."""
    total_bytes = len(texts.values)
    n_candidates = max_windows_per_super_kmer(width)
    minimizer_bytes = width - n_candidates + 1
    prefixes = arrays.sliding_byte_view(
        np.append(texts.values, np.zeros(n_candidates - 1, np.uint8)), "<u8"
    )
    # The high 32 bits order candidates by a hash of their prefix; the low 32 hold their position.
    min_keys = prefixes & arrays.LOW_BYTE_MASKS[min(minimizer_bytes, 8)]
    min_keys *= arrays.GOLDEN_RATIO_64
    min_keys.view("<u4")[::2] = np.arange(len(min_keys), dtype="<u4")
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    min_positions = min_keys.astype(np.int32)
    tail_lengths = np.minimum(texts.lengths, width - 1)
    min_positions[
        arrays.concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
    ] = -1
    starts = arrays.run_starts(min_positions)
    counts = np.diff(starts, append=total_bytes)
    is_valid = min_positions[starts] >= 0
    starts = starts[is_valid]
    counts = counts[is_valid]
    lengths = np.full(len(starts), minimizer_bytes)
    return SuperKmers(
        starts, counts, arrays.hash_slices(texts.values, min_positions[starts], lengths)
    )

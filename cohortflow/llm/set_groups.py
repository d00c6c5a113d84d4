"""Task-local operations on bounded groups of token sets: prefix filtering and Jaccard matching."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortflow.llm import arrays
from cohortflow.llm.arrays import Ragged

# Intersection sizes are computed by matrix multiplication, in tiles of this many tokens.
TOKENS_PER_TILE = 4096


class Group(NamedTuple):
    """A group of token sets, stored as a sorted token union and flattened indices into it."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    token_union: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Group":
        """Build a group from an Arrow struct with one array per field."""
        return cls(*(row[name].values.to_numpy() for name in cls._fields))

    @property
    def members(self) -> Ragged:
        """Each set's indices into ``token_union``."""
        return Ragged.of_lengths(self.places, self.sizes)


class Links(NamedTuple):
    """Per-set comparison result: the minimum id in its connected component and its match count."""

    set_id: np.ndarray
    root: np.ndarray
    links: np.ndarray


class Probes(NamedTuple):
    """Per prefix token and component root: the minimum member size and maximum candidate size."""

    token: np.ndarray
    root: np.ndarray
    smallest: np.ndarray
    reach: np.ndarray


def meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def select_prefix_tokens(
    group: Group, roots: np.ndarray, group_counts: np.ndarray, threshold: Fraction
) -> Probes:
    """Select the prefix tokens on which members may match sets in other groups.

    Each set is sorted rarest token first, using ``group_counts``, the number of groups containing
    each token. The overlap of two sets is bounded by the length of either suffix starting at their
    first common token. Each prefix token therefore bounds the size of a candidate first matched on
    it, and later tokens admit no candidates (Xiao, Wang, Lin and Yu, "Efficient similarity joins
    for near duplicate detection", 2008). Boilerplate tokens sort last, so rarer tokens are always
    used first.
    """
    numerator, denominator = threshold.as_integer_ratio()
    members = group.members
    vocab_size = len(group.token_union)
    by_rarity = np.argsort(group_counts, kind="stable")
    sorted_keys = np.sort(
        members.owners * vocab_size + np.argsort(by_rarity)[members.values]
    )
    prefix_indices = arrays.concat_ranges(
        members.offsets[:-1], group.sizes * (denominator - numerator) // denominator + 1
    )
    prefix_indices = prefix_indices[
        group_counts[by_rarity[sorted_keys[prefix_indices] % vocab_size]] > 1
    ]
    set_indices, ranks = np.divmod(sorted_keys[prefix_indices], vocab_size)
    sizes = group.sizes[set_indices]
    suffix_lengths = members.offsets[set_indices + 1] - prefix_indices
    probe_keys = arrays.factorize(roots)[set_indices] * vocab_size + ranks
    order = np.argsort(probe_keys)
    starts = arrays.run_starts(probe_keys[order])
    return Probes(
        token=group.token_union[by_rarity[ranks[order[starts]]]],
        root=roots[set_indices[order[starts]]],
        smallest=np.minimum.reduceat(sizes[order], starts),
        reach=np.maximum.reduceat(
            (suffix_lengths * (numerator + denominator) // numerator - sizes)[order],
            starts,
        ),
    )


def _filter_candidates(
    group: Group, shared_indices: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, Ragged]:
    """Prune members by overlap with the other group's union; return indices and shared tokens."""
    index_map = np.full(len(group.token_union), -1)
    index_map[shared_indices] = np.arange(len(shared_indices))
    reindexed = group.members._replace(values=index_map[group.places])
    overlap = reindexed.where(reindexed.values >= 0)
    candidates = np.flatnonzero(
        meets_threshold(overlap.lengths, group.sizes, threshold)
    )
    return candidates, overlap.take(candidates)


def _intersection_sizes(left: Ragged, right: Ragged, n_tokens: int) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""

    def build_dense_tile(sets: Ragged, start: int) -> np.ndarray:
        tile = sets.where(
            (sets.values >= start) & (sets.values < start + TOKENS_PER_TILE)
        )
        dense = np.zeros(
            (len(tile.lengths), min(TOKENS_PER_TILE, n_tokens - start)), np.float32
        )
        dense[tile.owners, tile.values - start] = 1
        return dense

    starts = range(0, n_tokens, TOKENS_PER_TILE)
    return sum(
        (build_dense_tile(left, start) @ build_dense_tile(right, start).T).astype(
            np.int64
        )
        for start in starts
    )


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Label each left and right set with the minimum id in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def compare_groups(a: Group, b: Group, threshold: Fraction) -> tuple[Links, Links]:
    """Match sets between two groups, or within one, and return the links for each side."""
    unions = a.token_union, b.token_union
    _, indices_a, indices_b = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    rows, left = _filter_candidates(a, indices_a, threshold)
    columns, right = _filter_candidates(b, indices_b, threshold)
    links_a, links_b = (
        Links(g.set_ids, g.set_ids.copy(), np.zeros_like(g.set_ids)) for g in (a, b)
    )
    if len(rows) and len(columns):
        intersection_sizes = _intersection_sizes(left, right, len(indices_a))
        union_sizes = a.sizes[rows, None] + b.sizes[columns] - intersection_sizes
        left_ids = a.set_ids[rows]
        right_ids = b.set_ids[columns]
        is_similar = meets_threshold(intersection_sizes, union_sizes, threshold)
        links_a.root[rows], links_b.root[columns] = _find_component_roots(
            is_similar, left_ids, right_ids
        )
        is_linked = is_similar & (left_ids[:, None] != right_ids)
        links_a.links[rows], links_b.links[columns] = (
            is_linked @ b.copies[columns],
            a.copies[rows] @ is_linked,
        )
    return links_a, links_b

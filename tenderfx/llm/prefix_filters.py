"""Prefix filtering with multiple global orderings (Rong et al., 2013), within a single task.

Under any fixed token ordering, two sufficiently similar sets share a token in their prefixes.
Dissimilar sets may share one by chance, but rarely under several orderings at once, so only pairs
that are candidates under every ordering are verified.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np

from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.words import mix64

# Every ordering sorts rare tokens first. Frequencies are bucketed on a log scale with these bases,
# and each ordering breaks ties within a bucket with a different hash.
FREQUENCY_STEPS = 1.01, 4, 16
# Bit flags for tokens in the first ordering's prefix and in its shorter, leading part.
IN_FIRST_PREFIX = 1
IS_LEADING = 1 << len(FREQUENCY_STEPS)


def compute_prefix_flags(
    tokens: np.ndarray, frequencies: np.ndarray, prefix_length: int, n_leading: int
) -> np.ndarray:
    """Return a bitmask per token, with one bit set for each ordering whose prefix contains it."""
    flags = np.zeros(len(tokens), np.uint8)
    for ordering, log_base in enumerate(FREQUENCY_STEPS):
        frequency_buckets = (np.log(frequencies) / np.log(log_base) + 1e-9).astype(
            np.uint64
        )
        sort_keys = (
            frequency_buckets << 52 | mix64(tokens.view(np.uint64) + ordering) >> 12
        )
        sorted_keys = np.sort(sort_keys)
        # Include all ties with the last prefix token; a longer prefix is always safe.
        flags[sort_keys <= sorted_keys[prefix_length - 1]] |= 1 << ordering
        if ordering == 0 and n_leading > 0:
            flags[sort_keys <= sorted_keys[n_leading - 1]] |= IS_LEADING
    return flags


class Tile:
    """A block of token sets to compare pairwise. Groups of sets are stored as integer bitsets.

    ``tokens`` holds each set's tokens in ascending order, but may omit tokens unique to one set;
    ``sizes`` are the full set sizes. If ``sides`` is given, only sets on different sides of the
    join are compared.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        flags: np.ndarray,
        sizes: list[int],
        percent: int,
        sides: list[int] | None = None,
    ):
        self._tokens = tokens
        self._sizes = sizes
        self._percent = percent
        self._candidates = [(1 << index) - 1 for index in range(len(tokens))]
        if sides:
            same_side = _build_overlap_bitsets([[side] for side in sides])
            self._candidates = [
                c & ~same for c, same in zip(self._candidates, same_side)
            ]
        for ordering in range(len(FREQUENCY_STEPS)):
            prefixes = [
                prefix.tolist() for prefix in tokens.where(flags >> ordering & 1)
            ]
            self._candidates = [
                c & overlap
                for c, overlap in zip(
                    self._candidates, _build_overlap_bitsets(prefixes)
                )
            ]

    def _similarity(self, a: int, b: int) -> float | None:
        """Return the Jaccard similarity of two sets, or None if it is below the threshold."""
        left = self._tokens[a]
        right = self._tokens[b]
        total_size = self._sizes[a] + self._sizes[b]

        def meets_threshold(overlap: int) -> bool:
            return 100 * overlap >= self._percent * (total_size - overlap)

        if not meets_threshold(min(len(left), len(right))):
            return None
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return overlap / (total_size - overlap) if meets_threshold(overlap) else None

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(lower index, higher index, similarity)`` for every similar pair."""
        for index, candidates in enumerate(self._candidates):
            while candidates:
                other = candidates.bit_length() - 1
                candidates ^= 1 << other
                if similarity := self._similarity(other, index):
                    yield other, index, similarity

    def roots(self) -> np.ndarray:
        """Return the lowest index in each set's connected component.

        Pairs already in the same component are not compared.
        """
        roots = np.arange(len(self._candidates))
        components = [1 << index for index in range(len(roots))]
        for index, candidates in enumerate(self._candidates):
            while candidates:
                other = (candidates & -candidates).bit_length() - 1
                candidates ^= 1 << other
                if self._similarity(other, index):
                    low, high = sorted((roots[index], roots[other]))
                    roots[roots == high] = low
                    components[low] |= components[high]
                    candidates &= ~components[low]
        return roots


def _build_overlap_bitsets(value_sets: list[list[int]]) -> list[int]:
    """Return, for each set, a bitset of the sets that share a value with it."""
    inverted_index = defaultdict(int)
    for index, values in enumerate(value_sets):
        bit = 1 << index
        for value in values:
            inverted_index[value] |= bit
    return [reduce(or_, map(inverted_index.get, values), 0) for values in value_sets]

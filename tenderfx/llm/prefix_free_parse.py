"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A *trigger* is a byte window whose minimum rolling hash is at its first or last position, i.e. a
closed syncmer (Edgar, 2021). This depends only on the window, as prefix-free parsing requires, and
unlike "hash modulo p" it bounds the gaps: every substring of ``min_bytes`` contains a trigger.

A *phrase* is a trigger plus its *head*, the bytes since the start of the previous trigger. Each
suffix of a text is therefore a phrase suffix followed by the parse suffix that starts at the
phrase's trigger. No phrase suffix is a prefix of another, so text suffixes sort by their rank in
the dictionary's suffix array, then by their rank in the parse's suffix array.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tenderfx.llm.ragged import RaggedArray, changes, concat_ranges

HASH_WINDOW_BYTES = 4
# Knuth's multiplicative hash: a prime near 2**32 divided by the golden ratio.
HASH_FACTOR = np.uint32(2654435761)


class Phrases(NamedTuple):
    """The text index of each phrase and its byte offsets in the concatenated texts.

    A phrase's *context*, from ``start`` to ``stop``, covers the substrings of ``min_bytes`` whose
    first trigger is the phrase's trigger.
    """

    text: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    stop: np.ndarray


class Suffixes(NamedTuple):
    """Suffixes in corpus suffix array order, each starting ``lead`` bytes before ``row``'s trigger.

    ``is_new`` marks suffixes whose first ``min_bytes`` differ from those of the previous suffix.
    ``at_border`` marks suffixes whose first ``min_bytes`` may also occur in rows before or after
    the input range.
    """

    row: np.ndarray
    lead: np.ndarray
    is_new: np.ndarray
    at_border: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that uses the sparsest triggers that still detect every repeat of ``min_bytes``."""

    min_bytes: int

    def __post_init__(self):
        if self.min_bytes <= HASH_WINDOW_BYTES:
            raise ValueError(f"repeats must be longer than {HASH_WINDOW_BYTES} bytes")

    @property
    def max_gap(self) -> int:
        """The maximum distance between the start offsets of consecutive triggers."""
        return (self.min_bytes - HASH_WINDOW_BYTES + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        """The trigger length in bytes."""
        return self.max_gap + HASH_WINDOW_BYTES

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_bytes:
            return np.zeros(0, np.int64)
        hashes = (
            np.ndarray(len(data) - HASH_WINDOW_BYTES + 1, "<u4", data, strides=1)
            * HASH_FACTOR
        )
        window_min, span = hashes, 0
        while step := min(span + 1, self.max_gap - span):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        return np.flatnonzero(
            (window_min == hashes[:-span]) | (window_min == hashes[span:])
        )

    def phrases(self, texts: RaggedArray) -> Phrases:
        """Parse each text independently, dropping phrases too near its end to start a repeat."""
        trigger = self._triggers(texts.values)
        text_index = np.searchsorted(texts.offsets, trigger, "right") - 1
        start = np.maximum(np.append(0, trigger + 1)[:-1], texts.offsets[text_index])
        stop = np.minimum(trigger + self.min_bytes, texts.offsets[text_index + 1])
        is_valid = stop - start >= self.min_bytes
        return Phrases(
            text_index[is_valid], start[is_valid], trigger[is_valid], stop[is_valid]
        )

    def corpus_order(self, heads: RaggedArray, tails: RaggedArray) -> Suffixes:
        """Sort the text suffixes for a contiguous range of the parse's suffix array.

        ``tails`` holds the first ``min_bytes`` of each parse suffix, in ascending order, and
        ``heads`` holds the bytes of each phrase before its trigger.
        """
        n_suffixes = heads.lengths + 1
        row = np.repeat(np.arange(len(heads)), n_suffixes)
        lead = concat_ranges(0, n_suffixes)
        is_long_enough = lead + tails.lengths[row] >= self.min_bytes
        row = row[is_long_enough]
        lead = lead[is_long_enough]

        tail_bytes = _to_padded_matrix(tails, self.min_bytes, 0)
        rank = self._dictionary_ranks(
            heads, tail_bytes[:, : self.trigger_bytes], row, lead
        )
        order = np.argsort(rank, kind="stable")
        row, lead = row[order], lead[order]

        # For each lead, assign ids to runs of tails that share their first min_bytes - lead bytes.
        min_lcp = self.min_bytes - np.arange(self.max_gap)
        run_ids = np.cumsum(
            _common_prefix_lengths(tail_bytes, tails.lengths) < min_lcp[:, None], axis=1
        )
        run_id = run_ids[lead, row]
        return Suffixes(
            row,
            lead,
            changes(rank[order], run_id),
            (run_id == 1) | (run_id == run_ids[lead, -1]),
        )

    def _dictionary_ranks(
        self,
        heads: RaggedArray,
        triggers: np.ndarray,
        row: np.ndarray,
        lead: np.ndarray,
    ) -> np.ndarray:
        """Return the rank of each phrase suffix in the suffix array of the distinct phrases."""
        gap = self.max_gap
        phrases = np.hstack(
            [_to_padded_matrix(heads, gap, gap - heads.lengths), triggers]
        )
        phrase_keys = np.hstack([phrases, heads.lengths[:, None].view(np.uint8)])
        _, unique_rows, phrase_ids, _ = np.unique_all(_lexicographic_ranks(phrase_keys))

        # Zero padding is safe because no phrase suffix is a prefix of another.
        n_suffixes = heads.lengths[unique_rows] + 1
        dictionary = np.pad(phrases[unique_rows], ((0, 0), (0, gap)))
        suffixes = sliding_window_view(dictionary, phrases.shape[1], axis=1)[
            np.repeat(np.arange(len(unique_rows)), n_suffixes),
            gap - concat_ranges(0, n_suffixes),
        ]
        ranks = RaggedArray.of_lengths(_lexicographic_ranks(suffixes), n_suffixes)
        return ranks.values[ranks.offsets[phrase_ids[row]] + lead]


def _to_padded_matrix(
    rows: RaggedArray, width: int, left_pad: np.ndarray | int
) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.uint8)
    matrix.ravel()[
        concat_ranges(np.arange(len(rows)) * width + left_pad, rows.lengths)
    ] = rows.values
    return matrix


def _lexicographic_ranks(matrix: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of a byte matrix."""
    rows = RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    dict_encoded = rows.to_bytes().dictionary_encode()
    return pc.rank(dict_encoded.dictionary).take(dict_encoded.indices).to_numpy()


def _common_prefix_lengths(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row with the previous row."""
    mismatches = np.pad(
        matrix[1:] != matrix[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    return np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )

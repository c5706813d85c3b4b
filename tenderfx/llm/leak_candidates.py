"""Candidate generation for benchmark leak detection. Words are integer ids; 0 means unknown.

A leaking window either quotes the item or omits only a bounded number of its words. Quotations are
found by n-gram hash lookup. Any other leak must contain some of the item's rare words close
together, even if all the omitted words are rare. The filters have no false negatives and few false
positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tenderfx.llm.paraphrase_checks import ItemMatcher
from tenderfx.llm.ragged import RaggedArray, changes, slice_by_weight, concat_ranges
from tenderfx.llm.words import GOLDEN_GAMMA

# Items are searched in groups with roughly this many rare-word hits in the current texts.
HITS_PER_GROUP = 100_000

_POSITION_BITS = 40


class CandidateIndex:
    """Index of benchmark items by n-gram and rare word. Word frequencies only affect performance."""

    def __init__(
        self,
        questions: RaggedArray,
        matchers: Sequence[ItemMatcher],
        ngram_size: int,
        frequencies: np.ndarray,
    ):
        self._quoted_words = ngram_size
        starts, hashes = _hash_known_ngrams(questions.values, ngram_size)
        item_ids = questions.owners()[starts]
        within_item_idx = np.flatnonzero(
            starts + ngram_size <= questions.offsets[item_ids + 1]
        )
        order = within_item_idx[
            np.lexsort((item_ids[within_item_idx], hashes[within_item_idx]))
        ]
        distinct_idx = order[changes(hashes[order], item_ids[order])]
        self._quotations = hashes[distinct_idx]
        self._quoted_item = item_ids[distinct_idx]

        rare_words, min_hits = zip(
            *(
                _select_rare_words(q, m.least_words, frequencies)
                for q, m in zip(questions, matchers)
            )
        )
        self._rare = RaggedArray.of_lengths(
            np.concatenate(rare_words), list(map(len, rare_words))
        )
        self._is_rare = np.bincount(self._rare.values, minlength=len(frequencies)) > 0
        self._needed = np.array(min_hits)
        self._spans = np.array([m.span for m in matchers])

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate word positions and their item indices, at least one per leaking window."""
        yield from self._quoted(words)
        yield from self._crowded(words)

    def _quoted(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts, hashes = _hash_known_ngrams(words, self._quoted_words)
        first_match = np.searchsorted(self._quotations, hashes)
        counts = np.searchsorted(self._quotations, hashes, "right") - first_match
        for chunk in slice_by_weight(counts, HITS_PER_GROUP):
            item_ids = self._quoted_item[
                concat_ranges(first_match[chunk], counts[chunk])
            ]
            yield np.repeat(starts[chunk], counts[chunk]), item_ids

    def _crowded(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rare_words = self._rare
        positions = np.flatnonzero(self._is_rare[words])
        postings = RaggedArray.of_lengths(
            positions[np.argsort(words[positions], kind="stable")],
            np.bincount(words[positions], minlength=len(self._is_rare)),
        )
        rare_item_ids = rare_words.owners()
        counts = postings.lengths[rare_words.values]
        for group in slice_by_weight(rare_words.reduce(np.add, counts), HITS_PER_GROUP):
            chunk = slice(
                rare_words.offsets[group.start], rare_words.offsets[group.stop]
            )
            positions = postings.values[
                concat_ranges(postings.offsets[rare_words.values[chunk]], counts[chunk])
            ]
            # Pack the item index into the high bits so hits of different items never share a window.
            hits = np.sort(
                np.repeat(rare_item_ids[chunk], counts[chunk]) << _POSITION_BITS
                | positions
            )
            item_ids = hits >> _POSITION_BITS
            last_idx = np.arange(len(hits)) + self._needed[item_ids] - 1
            in_window = (last_idx < len(hits)) & (
                hits.take(last_idx, mode="clip") - hits < self._spans[item_ids]
            )
            yield hits[in_window] & ((1 << _POSITION_BITS) - 1), item_ids[in_window]


def _hash_known_ngrams(
    words: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram that contains no unknown words."""
    boundaries = np.concatenate([[-1], np.flatnonzero(words == 0), [len(words)]])
    counts = np.diff(boundaries) - ngram_size
    starts = concat_ranges(boundaries[:-1][counts > 0] + 1, counts[counts > 0])
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size if len(starts) else 0):
        hashes = hashes * GOLDEN_GAMMA + words[starts + offset]
    return starts, hashes


def _select_rare_words(
    question: np.ndarray, min_words: int, frequencies: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return an item's rare words and their minimum count among any ``min_words`` of its words."""
    max_missing = len(question) - min_words
    if max_missing < 0:
        return question[:0], 1
    rarest_first = question[np.argsort(frequencies[question], kind="stable")]
    rare_words = np.unique(rarest_first[: max_missing + 2 + min_words // 8])
    return rare_words, int(np.isin(question, rare_words).sum()) - max_missing

"""Check whether a text window quotes or paraphrases a benchmark item. Words are integer ids."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for how much of an item must appear, in order, in a window 1.5 times its length.

    A leak requires ``min_share`` of the item's words, or ``min_share_with_answer`` if the answer is
    in the window or within ``answer_reach`` words after it. Matches of fewer than ``min_words``,
    counting question and answer together, are ignored. An exact match of ``min_quoted_words``
    consecutive words is a leak regardless of item length.
    """

    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    answer_reach: int = 50
    min_words: int = 6
    min_quoted_words: int = 13


class ItemMatcher:
    """Match one item by bit-parallel longest common subsequence, or LCS (Hyyrö, 2004).

    An ``implied`` answer is part of the question, so it adds nothing to the matched word count.
    """

    def __init__(
        self,
        question: list[int],
        answer: list[int],
        criteria: LeakCriteria,
        implied: bool = False,
    ):
        self._length = len(question)
        self._answer = answer
        self._reach = criteria.answer_reach
        self._question = question
        self._quoted_words = criteria.min_quoted_words
        self._enough = max(
            math.ceil(criteria.min_share * len(question)), criteria.min_words
        )
        min_words_with_answer = math.ceil(
            criteria.min_share_with_answer * len(question)
        )
        self._min_words = criteria.min_words
        self._beside_answer = criteria.min_words - (0 if implied else len(answer))
        self.least_words = max(min_words_with_answer, self._beside_answer, 1)
        self.span = math.ceil(1.5 * len(question))
        self._places = defaultdict(int)
        for position, word in enumerate(question):
            self._places[word] |= 1 << position

    def common_words(self, words: list[int]) -> int:
        """Return the length of the longest common subsequence of ``words`` and the question."""
        unmatched = full_mask = (1 << self._length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & position_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self._length - unmatched.bit_count()

    def _runs(self, words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(self._quoted_words)))

    @cached_property
    def _quotations(self) -> frozenset[tuple[int, ...]]:
        return frozenset(self._runs(self._question))

    def _quotes(self, words: list[int]) -> bool:
        return not self._quotations.isdisjoint(self._runs(words))

    def _may_leak(self, words: list[int], lcs_length: int) -> bool:
        return lcs_length >= self.least_words or (
            lcs_length >= self._quoted_words and self._quotes(words)
        )

    def _holds_answer(self, words: list[int], lcs_length: int) -> bool:
        """Check that the answer is present and ``min_words`` is met without double counting."""
        answer_length = len(self._answer)
        window = words[: self.span]
        return answer_length > 0 and any(
            lcs_length >= self._min_words
            or self.common_words(window[:i] + window[i + answer_length :])
            >= self._beside_answer
            for i in range(len(words))
            if words[i : i + answer_length] == self._answer
        )

    def best_leak(
        self, words: list[int], passages: Iterable[tuple[int, int]]
    ) -> tuple[float, bool] | None:
        """Return ``(matched fraction, has_answer)`` for the best leak, or None if there is none.

        Only windows that overlap one of the ``passages``, given as ``(start, stop)``, are checked.
        """
        window_size = self.span
        stride = max(self._length // 4, 1)
        window_starts = set()
        for start, stop in passages:
            region_start = max(start - window_size, 0) // stride * stride
            region = words[region_start : stop + window_size]
            if self._may_leak(region, self.common_words(region)):
                window_starts.update(range(region_start, stop, stride))
        leaks = []
        for start in window_starts:
            window = words[start : start + window_size]
            if self._may_leak(window, lcs_length := self.common_words(window)):
                end = start + window_size + self._reach + len(self._answer)
                has_answer = self._holds_answer(words[start:end], lcs_length)
                if has_answer or lcs_length >= self._enough or self._quotes(window):
                    leaks.append((lcs_length / self._length, has_answer))
        return max(leaks, default=None)

"""TF-IDF passage vectors for texts encoded as word ids from a benchmark's vocabulary."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tenderfx.llm.ragged import RaggedArray, changes, concat_ranges, run_lengths
from tenderfx.llm.randomized_svd import SparseMatrix

# Document passages are sliding windows with this stride and twice this length. Item passages are at
# most one stride long, so a copied item passage always fits within a single document passage.
STRIDE_WORDS = 32


def count_passages(texts: RaggedArray) -> np.ndarray:
    """Return the number of passages in each text."""
    return np.maximum(-(-texts.lengths // STRIDE_WORDS) - 1, 1)


def get_passage_indices(texts: RaggedArray, positions: np.ndarray) -> np.ndarray:
    """Map each word position in the flattened texts to the index of a passage that contains it."""
    text_idx = np.searchsorted(texts.offsets, positions, "right") - 1
    counts = count_passages(texts)
    stride_idx = np.minimum(
        (positions - texts.offsets[text_idx]) // STRIDE_WORDS, counts[text_idx] - 1
    )
    return (np.cumsum(counts) - counts)[text_idx] + stride_idx


def split_items_into_passages(items: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split items into evenly sized passages, and return the passages and their item indices."""
    counts = -(-items.lengths // STRIDE_WORDS)
    item_idx = np.repeat(np.arange(len(items)), counts)
    starts = (
        items.offsets[item_idx]
        + concat_ranges(0, counts) * items.lengths[item_idx] // counts[item_idx]
    )
    return RaggedArray(items.values, np.append(starts, len(items.values))), item_idx


def build_term_count_matrix(
    texts: RaggedArray, word_to_column: np.ndarray
) -> SparseMatrix:
    """Build the passage-by-term count matrix, ignoring words mapped to column -1."""
    columns = word_to_column[texts.values]
    n_columns = int(word_to_column.max()) + 1
    positions = RaggedArray(np.arange(len(columns)), texts.offsets).where(columns >= 0)
    text_idx = positions.owners()
    n_passages = count_passages(texts)
    stride_idx = (positions.values - texts.offsets[text_idx]) // STRIDE_WORDS
    cells = (
        (np.cumsum(n_passages) - n_passages)[text_idx] + stride_idx
    ) << 32 | columns[positions.values]
    cells = np.sort(
        np.append(
            cells[stride_idx < n_passages[text_idx]], cells[stride_idx > 0] - (1 << 32)
        )
    )
    is_first = changes(cells)
    rows, columns = np.divmod(cells[is_first], 1 << 32)
    return SparseMatrix(
        rows, columns, run_lengths(is_first), (int(n_passages.sum()), n_columns)
    )


def passage_frequencies(texts: RaggedArray, vocab_size: int) -> np.ndarray:
    """Count the passages containing each word. Index 0 holds the total number of passages."""
    counts = build_term_count_matrix(texts, np.arange(vocab_size) - 1)
    return np.append(
        counts.shape[0], np.bincount(counts.columns, minlength=vocab_size - 1)
    )


@dataclass(frozen=True)
class TermWeights:
    """Word-to-column mapping and passage-level IDF weights for the selected terms."""

    column_of: np.ndarray
    rarity: np.ndarray

    @classmethod
    def for_search(cls, query_passages: RaggedArray, frequencies: np.ndarray) -> Self:
        """Select as terms the rarest two thirds of each query passage's words found in the corpus.

        Unlike a fixed stop-word list, this retains terms even for an item that is common throughout
        the corpus, and for a paraphrase that has replaced the rarest half of the words.
        """
        is_term = np.zeros(len(frequencies), bool)
        distinct_words, _ = query_passages.where(
            frequencies[query_passages.values] > 0
        ).tally()
        for words in distinct_words:
            rarest_first = words[np.argsort(frequencies[words], kind="stable")]
            is_term[rarest_first[: 2 * len(words) // 3 + 1]] = True
        idf = 1 + np.log(frequencies[0] / frequencies[is_term])
        return cls(np.where(is_term, np.cumsum(is_term) - 1, -1), idf)

    def vectors(self, texts: RaggedArray) -> SparseMatrix:
        """Return L2-normalized TF-IDF vectors, one row per passage."""
        counts = build_term_count_matrix(texts, self.column_of)
        weights = (1 + np.log(counts.weights)) * self.rarity[counts.columns]
        weights /= np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
        return SparseMatrix(
            counts.rows, counts.columns, weights.astype(np.float32), counts.shape
        )

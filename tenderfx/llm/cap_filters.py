"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction; a unit vector passes it if their inner product exceeds a threshold. Similar
vectors often pass the same filter and dissimilar ones almost never do. A product code generates
millions of directions by concatenating one short random codeword per block of coordinates, so all
filters that a vector passes can be list-decoded from a few hundred inner products.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np

from tenderfx.llm.ragged import RaggedArray

# Filters per code for each input vector, enough to make collisions of unrelated vectors rare.
TARGET_FILTERS_PER_VECTOR = 1000
# Trade-off: more codewords slow down decoding, while more blocks lengthen the decoded lists.
MAX_WORDS = 1024
# Shorter vectors are embedded in this many dimensions, so that a block's codewords differ enough.
MIN_DIMENSIONS = 64
N_CALIBRATION_VECTORS = 512


@dataclass(frozen=True)
class CapFilters:
    """``n_codes`` independent product codes with ``n_words ** n_blocks`` filters each.

    The threshold is calibrated so that a fraction ``coverage`` of all directions passes at least one
    filter of a given code. Regardless of code size, the defaults give over 99.9% recall for pairs
    with a cosine similarity of 0.98. Lower similarities need more codes.
    """

    n_blocks: int = 3
    n_words: int = 256
    n_codes: int = 64
    coverage: float = 0.25
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> Self:
        """Size the codes for ``n_vectors``, keeping the work per vector roughly constant."""
        n_filters = TARGET_FILTERS_PER_VECTOR * max(n_vectors, 1)
        n_blocks = max(cls.n_blocks, math.ceil(math.log(n_filters, MAX_WORDS)))
        return cls(n_blocks, max(cls.n_words, math.ceil(n_filters ** (1 / n_blocks))))

    def passed(self, unit_vectors: np.ndarray) -> RaggedArray:
        """Return the ids of all filters that each unit vector passes."""
        rotation, codes = _build_rotation_and_codes(self, unit_vectors.shape[1])
        rotated = unit_vectors.astype(np.float32) @ rotation
        decoded = [code.decode(rotated) for code in codes]
        vector_indices = np.concatenate([indices for indices, _ in decoded])
        filter_ids = np.concatenate(
            [ids * self.n_codes + i for i, (_, ids) in enumerate(decoded)]
        )
        counts = np.bincount(vector_indices, minlength=len(unit_vectors))
        return RaggedArray.of_lengths(
            filter_ids[np.argsort(vector_indices, kind="stable")], counts
        )


class ProductCode:
    """A random split of the coordinates into blocks, with random unit codewords for each block."""

    def __init__(self, width: int, filters: CapFilters, rng: np.random.Generator):
        self.coordinates = rng.permutation(width).reshape(filters.n_blocks, -1)
        n_blocks, block_width = self.coordinates.shape
        self.words = _random_unit_vectors(rng, n_blocks, filters.n_words, block_width)
        max_scores = self.scores(
            _random_unit_vectors(rng, N_CALIBRATION_VECTORS, width)
        ).max(axis=2)
        self.threshold = np.quantile(max_scores.sum(axis=0), 1 - filters.coverage)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inner products, indexed by (block, vector, codeword)."""
        return (
            np.stack([vectors[:, block] for block in self.coordinates]) @ self.words.mT
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector indices and filter ids of all pairs that reach the threshold.

        Codewords are chosen block by block. A branch is pruned as soon as the best codewords of the
        remaining blocks cannot bring it up to the threshold, so every retained branch has a match.
        """
        scores = self.scores(vectors)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.threshold
        vector_indices = np.flatnonzero(slack >= 0)
        slack = slack[vector_indices]
        filter_ids = np.zeros(len(vector_indices), np.int64)
        for block_scores, block_max in zip(scores, max_scores):
            losses = block_max[vector_indices, None] - block_scores[vector_indices]
            parent, codeword = np.nonzero(losses <= slack[:, None])
            vector_indices = vector_indices[parent]
            slack = slack[parent] - losses[parent, codeword]
            filter_ids = filter_ids[parent] * losses.shape[1] + codeword
        return vector_indices, filter_ids


def _random_unit_vectors(rng: np.random.Generator, *shape: int) -> np.ndarray:
    vectors = rng.standard_normal(shape, np.float32)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@lru_cache(maxsize=4)
def _build_rotation_and_codes(
    filters: CapFilters, n_dimensions: int
) -> tuple[np.ndarray, list[ProductCode]]:
    """Build a random rotation and the product codes, seeded so that every task gets the same ones."""
    rng = np.random.default_rng(filters.seed)
    width = filters.n_blocks * math.ceil(
        max(n_dimensions, MIN_DIMENSIONS) / filters.n_blocks
    )
    rotation = np.linalg.qr(rng.standard_normal((width, n_dimensions))).Q.T.astype(
        np.float32
    )
    return rotation, [ProductCode(width, filters, rng) for _ in range(filters.n_codes)]

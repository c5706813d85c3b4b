"""Randomised SVD (Halko, Martinsson and Tropp, 2011) of a row-partitioned sparse matrix.

The rows are never shuffled. Each pass multiplies them by a small dense matrix, and only one
fixed-size product per task is shuffled and summed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tenderfx.llm.ragged import RaggedArray, changes, run_lengths
from tenderfx.llm.tasks import Batches, make_record_batch, map_batches

OVERSAMPLING = 16
# Non-zero entries per chunk, sized so that the gathered dense rows fit in the CPU cache.
GATHERED_CELLS = 512
# Maximum rows per dense product, regardless of how many rows a single text produces.
BAND_ROWS = 8192


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> Self:
        """Return the transpose of the matrix."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        entries = self.columns[order], self.rows[order], self.weights[order]
        return type(self)(*entries, self.shape[::-1])

    def bands(self) -> Iterator[tuple[int, Self]]:
        """Yield ``(start_row, block)`` for consecutive blocks of at most ``BAND_ROWS`` rows."""
        for start_row in range(0, self.shape[0], BAND_ROWS):
            n_rows = min(BAND_ROWS, self.shape[0] - start_row)
            in_band = slice(
                *np.searchsorted(self.rows, [start_row, start_row + n_rows])
            )
            entries = (
                self.rows[in_band] - start_row,
                self.columns[in_band],
                self.weights[in_band],
            )
            yield start_row, type(self)(*entries, (n_rows, self.shape[1]))

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of non-zero entries."""
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        counts = np.bincount(self.rows, minlength=self.shape[0])
        starts = np.cumsum(counts) - counts
        by_count = np.argsort(counts)[np.sum(counts == 0) :]
        for group in RaggedArray.of_lengths(
            by_count, run_lengths(changes(counts[by_count]))
        ):
            indices = starts[group, None] + np.arange(counts[group[0]])
            weights = self.weights[indices][:, None]
            columns = self.columns[indices]
            chunk_size = GATHERED_CELLS // indices.shape[1] + 1
            for start in range(0, len(group), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[group[chunk]] = (
                    weights[chunk] @ dense.take(columns[chunk], axis=0)
                )[:, 0]
        return product

    def gram_product(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ dense``, where ``A`` is this matrix."""
        return reduce(
            np.add, (band.transposed() @ (band @ dense) for _, band in self.bands())
        )


def distributed_sum(
    df: DataFrame,
    compute_terms: Callable[[Batches], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum same-shaped arrays within each partition, then merge the partial sums by stripe."""
    n_stripes = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def serialize_stripes(sums: dict[int, np.ndarray]) -> Batches:
        if sums:
            yield make_record_batch(
                stripe=list(sums), values=[values.tobytes() for values in sums.values()]
            )

    def sum_partition(batches: Batches) -> Batches:
        if np.any(total := sum(compute_terms(batches))):
            stripes = np.array_split(total.astype(float).ravel(), n_stripes)
            yield from serialize_stripes(dict(enumerate(stripes)))

    def merge_stripes(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            values = RaggedArray.of_bytes(batch["values"], np.float64)
            for stripe, partial_sum in zip(batch["stripe"].to_pylist(), values):
                sums[stripe] += partial_sum
        yield from serialize_stripes(sums)

    schema = "stripe long, values binary"
    partial_sums_df = map_batches(df, sum_partition, schema).repartition("stripe")
    stripes = sorted(map_batches(partial_sums_df, merge_stripes, schema).collect())
    total = np.frombuffer(b"".join(values for _, values in stripes))
    return total.reshape(shape) if stripes else np.zeros(shape)


def right_singular_vectors(
    gram_product: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    seed: int = 0,
) -> np.ndarray:
    """Return the leading right singular vectors as columns, using two Gram matrix products."""
    random_matrix = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + OVERSAMPLING, n_columns)), np.float32
    )
    basis = np.linalg.qr(gram_product(random_matrix)).Q.astype(np.float32)
    eigenvectors_asc = np.linalg.eigh(basis.T @ gram_product(basis)).eigenvectors
    return (basis @ eigenvectors_asc[:, ::-1][:, :rank]).astype(np.float32)

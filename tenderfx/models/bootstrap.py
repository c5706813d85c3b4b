"""Confidence intervals for group means using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Each resample gives every row a Poisson(1) weight, so rows can be processed independently. Tasks
compute partial sums for all resamples at once, and only those sums are shuffled. Weights are
derived from hashes of the row ID, so the result is independent of row order and partitioning.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    try_divide,
    xxhash64,
)

# Leaves over 1,000 usable resamples even for a single-row group, where 37% of them are empty.
N_RESAMPLES = 2000
ROWS_PER_CHUNK = 128
MAX_GROUPS_IN_MEMORY = 1000

# The increment and the mixing steps (shift, multiplier) of the SplitMix64 generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# Task output per source: exact aggregates, plus the partial sum and size of each resample.
PARTIAL_SUMS_SCHEMA = (
    "source string, n long, total double, least double, greatest double, "
    "sums array<double>, sizes array<double>"
)


def bootstrap_mean_intervals(
    values_df: DataFrame, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return the exact count and mean of ``value_usd`` per source, with a percentile interval."""
    seeded_df = values_df.select(
        "source", "value_usd", xxhash64("row_id", lit(seed)).alias("seed")
    )
    partial_sums_df = seeded_df.mapInPandas(_make_resampler(), PARTIAL_SUMS_SCHEMA)
    resamples_df = (
        partial_sums_df.select("*", posexplode("sums").alias("resample", "sum"))
        .groupBy("source", "resample")
        .agg(
            try_divide(F.sum("sum"), F.sum(col("sizes")[col("resample")])).alias(
                "mean"
            ),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )

    def clamped_percentile(p: float) -> Column:
        # Floating-point error could otherwise push a mean outside the observed range.
        return least(greatest(percentile("mean", p), F.min("least")), F.max("greatest"))

    return resamples_df.groupBy("source").agg(
        F.max("n").alias("n_tenders"),
        (F.max("total") / F.max("n")).alias("mean_value_usd"),
        clamped_percentile((1 - confidence) / 2).alias("lower_usd"),
        clamped_percentile((1 + confidence) / 2).alias("upper_usd"),
    )


def _make_resampler() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function that computes partial sums for each resample.

    Closures are pickled by value, so executors do not need to import this module.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    # Each 64-bit hash yields four 16-bit random draws.
    offsets = np.arange(N_RESAMPLES // 4, dtype=np.uint64) * np.uint64(
        SPLITMIX_INCREMENT
    )

    def compute_weighted_sums(group: pd.DataFrame) -> np.ndarray:
        seeds = group["seed"].to_numpy().view(np.uint64)
        terms = np.vstack([group["value_usd"].to_numpy(), np.ones(len(group))])
        sums = np.zeros((2, N_RESAMPLES))
        for start in range(0, len(group), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            state = seeds[chunk, None] + offsets
            for shift, multiplier in SPLITMIX_STEPS:
                state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
            sums += terms[:, chunk] @ poisson_lookup.take(state.view(np.uint16)).astype(
                float
            )
        return sums

    def to_dataframe(aggregates: dict) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (source, *exact_stats, *sums)
                for source, (*exact_stats, sums) in aggregates.items()
            ]
        )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aggregates = {}
        for batch in batches:
            for source, group in batch.dropna().groupby("source"):
                n, total, min_value, max_value, sums = aggregates.get(
                    source, (0, 0, np.inf, -np.inf, 0)
                )
                values = group["value_usd"]
                aggregates[source] = (
                    n + len(values),
                    total + values.sum(),
                    min(min_value, values.min()),
                    max(max_value, values.max()),
                    sums + compute_weighted_sums(group),
                )
                if len(aggregates) == MAX_GROUPS_IN_MEMORY:
                    yield to_dataframe(aggregates)
                    aggregates = {}
        if aggregates:
            yield to_dataframe(aggregates)

    return resample_partition

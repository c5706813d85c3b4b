"""Cluster tender values into size bands using k-means (Lloyd's algorithm) on log values."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log

from tenderfx.functions.numbers import is_positive_finite
from tenderfx.operators.filters import filter_without_pushdown
from tenderfx.sources.storage import materialize

# Prevents floating-point error from breaking ties for values midway between two centroids.
TIE_TOLERANCE = 1e-12


def compute_size_bands(
    tenders_df: DataFrame, n_bands: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Cluster the positive values and return each band's count, geometric mean, min and max.

    Centroids are initialized evenly across the range, so the result is deterministic. Each
    iteration is one aggregation returning a row per band. Stops early once assignments converge.
    """
    positive_df = filter_without_pushdown(tenders_df, is_positive_finite("value_usd"))
    values_df = materialize(
        positive_df.select("value_usd", log("value_usd").alias("log"))
    )

    min_log, max_log = (
        bound or 0.0 for bound in values_df.agg(F.min("log"), F.max("log")).first()
    )
    centroids = [
        min_log + (max_log - min_log) * (i + 0.5) / n_bands for i in range(n_bands)
    ]
    counts = None
    for _ in range(max_iterations - 1 if min_log < max_log else 0):
        band_stats = (
            _group_by_nearest_centre(values_df, centroids)
            .agg(avg("log"), F.count("*"))
            .collect()
        )
        for band, centroid, _ in band_stats:
            centroids[band - 1] = centroid
        previous_counts = counts
        counts = {band: count for band, _, count in band_stats}
        if counts == previous_counts:
            break

    return _group_by_nearest_centre(values_df, centroids).agg(
        F.count("*").alias("n_values"),
        exp(avg("log")).alias("centre_usd"),
        F.min("value_usd").alias("min_value_usd"),
        F.max("value_usd").alias("max_value_usd"),
    )


def _group_by_nearest_centre(
    values_df: DataFrame, centroids: Sequence[float]
) -> GroupedData:
    """Group by ``band``, the 1-based index of the nearest centroid. Ties go to the lower band."""
    boundaries = sorted(
        {(low + high) / 2 + TIE_TOLERANCE for low, high in pairwise(centroids)}
    )
    # Use a Bucketizer instead of literals so that all iterations reuse the same generated code.
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="log", outputCol="below"
    )
    return bucketizer.transform(values_df).groupBy(
        (col("below").cast("int") + 1).alias("band")
    )

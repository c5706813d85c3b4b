"""Summary statistics and plot data for histograms, bar charts, box plots and scatter plots."""

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tenderfx.functions.numbers import finite, nan_to_null
from tenderfx.operators.filters import dropna_without_pushdown
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.order_statistics import (
    lower_hinge,
    compute_order_statistics,
    quantile_position,
    upper_hinge,
)
from tenderfx.operators.ranking import top_n_per_group
from tenderfx.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Pairs of (rounded bin width, largest raw width that rounds to it) within one power of ten.
NICE_BIN_WIDTHS = (
    (1, Decimal("1.4")),
    (2, Decimal("2.8")),
    (5, Decimal(7)),
    (10, Decimal(10)),
)

# Values at most this fraction of a bin width above an edge are treated as equal to the edge.
EDGE_TOLERANCE = 1e-7


def mean_by_group(
    df: DataFrame, key: str = "source", value: str = "value_usd"
) -> DataFrame:
    """Return the count and mean per group, excluding null keys and null or NaN values."""
    valid_value = nan_to_null(value)
    means = df.groupBy(key).agg(
        count(valid_value).alias("n_tenders"), avg(valid_value).alias(f"mean_{value}")
    )
    return means.where(col(key).isNotNull() & (col("n_tenders") > 0))


def mean_within_bounds(
    df: DataFrame, bounds: Sequence[tuple[float, float]], key: str = "source"
) -> DataFrame:
    """Return the count, share and mean of in-range values per group and pair of exclusive bounds.

    All pairs are computed in a single aggregation to avoid replicating the input for each pair.
    """

    def aggregate_range(low: float, high: float) -> Column:
        value = col("value_usd")
        value_in_range = when((value > low) & (value < high), value)
        return struct(
            lit(float(low)).alias("min_usd"),
            lit(float(high)).alias("max_usd"),
            count(value_in_range).alias("n_tenders"),
            try_divide(count(value_in_range), count(value)).alias("kept_share"),
            avg(value_in_range).alias("mean_value_usd"),
        )

    range_stats = array(*[aggregate_range(*pair) for pair in bounds]).alias("variants")
    return df.groupBy(key).agg(range_stats).select(key, inline("variants"))


def summarize(df: DataFrame, value: str = "value_usd") -> DataFrame:
    """Return one row with the count, min, max, mean, exact quartiles and missing value count.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    values = df.select(nan_to_null(value).alias(value))
    n_missing = values.agg(count_if(col(value).isNull())).scalar()
    quartiles = {name: quantile_position(p) for name, p in QUARTILES.items()}
    summary = compute_order_statistics(values, value, [], quartiles).withColumn(
        "n_missing", n_missing
    )
    return summary.select(
        "n_values",
        "min_value",
        "q1",
        "median",
        "mean_value",
        "q3",
        "max_value",
        "n_missing",
    )


def approximate_quantiles(
    df: DataFrame,
    key: str = "source",
    value: str = "value_usd",
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quartiles and the 99th percentile per group in one pass with bounded-size sketches."""
    quantiles = {**QUARTILES, "p99": 0.99}
    estimates = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    summary = df.groupBy(key).agg(
        count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        F.max(value).alias("max_value"),
    )
    return summary.where(col("n_values") > 0)


def compute_bin_edges(n_values: int, min_value: float, max_value: float) -> list[float]:
    """Return equally spaced bin edges, with a bin count close to Sturges' rule (1926)."""
    if min_value == max_value:
        return [min_value, max_value]
    low = Decimal(repr(min_value))
    high = Decimal(repr(max_value))
    raw_width = (high - low) / ((n_values - 1).bit_length() + 1)
    scale = Decimal(10) ** raw_width.adjusted()
    width = next(
        step * scale for step, limit in NICE_BIN_WIDTHS if raw_width <= limit * scale
    )
    return [
        float(i * width)
        for i in range(math.floor(low / width), math.ceil(high / width) + 1)
    ]


def histogram(
    df: DataFrame, value: str = "value_usd", edges: Sequence[float] | None = None
) -> DataFrame:
    """Count the finite values in each bin, including empty bins.

    Bins are right-closed, and the first also includes its lower edge. If ``edges`` is omitted,
    rounded edges are computed with an extra scan of ``df``. Values outside the edges are ignored.
    """
    values = df.select(finite(value).alias(value))
    if edges is None:
        n_values, min_value, max_value = values.agg(
            count(value), F.min(value), F.max(value)
        ).first()
        edges = compute_bin_edges(n_values, min_value, max_value) if n_values else []

    bins, prev_cum_count = [], lit(0)
    for bin_id, (lower, upper) in enumerate(pairwise(edges), start=1):
        tolerance = EDGE_TOLERANCE * (upper - lower)
        cum_count = count_if(col(value).between(edges[0], upper + tolerance))
        bins.append(
            struct(
                *map(lit, (bin_id, float(lower), float(upper))),
                cum_count - prev_cum_count,
            )
        )
        prev_cum_count = cum_count
    schema = "array<struct<bin: int, lower_edge: double, upper_edge: double, n_values: bigint>>"
    return values.agg(array(*bins).cast(schema).alias("bins")).select(inline("bins"))


def count_points(
    df: DataFrame, axes: Sequence[str], colour: str | None = None
) -> DataFrame:
    """Count rows per distinct non-null point, for a bar chart (one axis) or scatter plot (two)."""
    keys = [colour, *axes] if colour else list(axes)
    return (
        dropna_without_pushdown(df, axes)
        .groupBy(*keys)
        .agg(count("*").alias("n_points"))
    )


def with_boxplot_stats(
    df: DataFrame, key: str = "source", value: str = "value_usd"
) -> DataFrame:
    """Add the exact hinges and median of each row's group, and set ``side`` for outliers.

    An outlier is more than 1.5 times the IQR below (``low``) or above (``high``) the hinges.
    """
    values = materialize(df).dropna(subset=[key, value])
    positions = {
        "lower_hinge": lower_hinge,
        "median": quantile_position(0.5),
        "upper_hinge": upper_hinge,
    }
    group_stats = compute_order_statistics(values, value, [key], positions).select(
        key, *positions
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("upper_hinge") - col("lower_hinge"))
    is_low = col(value) < col("lower_hinge") - fence_offset
    is_high = col(value) > col("upper_hinge") + fence_offset
    outlier_side = when(is_low, "low").when(is_high, "high")
    return lookup_join(values, group_stats, [key]).withColumn("side", outlier_side)


def compute_boxplot_stats(
    df: DataFrame, key: str = "source", value: str = "value_usd"
) -> DataFrame:
    """Return Tukey box plot statistics per group: hinges, median, whiskers and outlier count."""
    inlier_value = when(col("side").isNull(), col(value))
    flagged = with_boxplot_stats(df.select(key, value), key, value)
    return flagged.groupBy(key).agg(
        count("*").alias("n_values"),
        F.min(inlier_value).alias("lower_whisker"),
        *[F.max(name).alias(name) for name in ("lower_hinge", "median", "upper_hinge")],
        F.max(inlier_value).alias("upper_whisker"),
        count("side").alias("n_outliers"),
    )


def sample_per_group(
    df: DataFrame, key: str, id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows per group, number them by id and add the group's ``n_eligible``.

    The rows with the smallest id hashes are selected, so the sample does not depend on input
    order or partitioning.
    """
    eligible = materialize(df)
    sampled = top_n_per_group(
        eligible, [key], [xxhash64(id_col, lit(seed)), id_col], size
    )
    position = row_number().over(Window.partitionBy(key).orderBy(id_col))
    group_counts = eligible.groupBy(key).agg(count("*").alias("n_eligible"))
    return sampled.withColumn("position", position).join(group_counts, key)

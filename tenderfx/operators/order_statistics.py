"""Exact medians, quartiles and hinges for groups of any size.

Spark's ``percentile`` holds an entire group in one task's memory, and a window sorts it in one
task. This module counts values in ordered buckets instead. The cumulative count identifies the
bucket containing a target rank, which is split until it is small enough to count by distinct value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    rint,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize, release_materialized

PositionFn = Callable[[Column], Column]

BUCKETS_PER_DOUBLING = 16
SPLITS_PER_BUCKET = 4096
MAX_VALUES_PER_TASK = 100_000


def quantile_position(p: float) -> PositionFn:
    """Return the position function ``1 + (n - 1) p``, type 7 in Hyndman and Fan (1996)."""
    return lambda n: (n - 1) * p + 1


def lower_hinge(n: Column) -> Column:
    """Return the position of Tukey's (1977) lower hinge among ``n`` values."""
    return floor((n + 3) / 2) / 2


def upper_hinge(n: Column) -> Column:
    """Return the position of Tukey's upper hinge among ``n`` values."""
    return n + 1 - lower_hinge(n)


def compute_order_statistics(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    positions: Mapping[str, PositionFn],
    values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return the value at each named position in ascending order, per group.

    Positions are 1-based functions of the group size; fractional positions are linearly
    interpolated. The result also has ``n_values``, ``min_value``, ``mean_value`` and ``max_value``.
    Rows with a null key or a null or NaN value are excluded. ``df`` is scanned at least twice, so
    materialize it first if it is expensive to compute.
    """
    values = df.select(*keys, col(value).cast("double").alias("_value")).dropna()
    values = values.withColumn("_magnitude", _magnitude(col("_value")))
    targets = materialize(_locate_initial_buckets(values, keys, positions))

    needs_split = (col("_size") > values_per_task) & (col("_low") < col("_high"))
    fraction = try_divide(col("_value") - col("_low"), col("_high") - col("_low"))
    while not targets.where(needs_split).isEmpty():
        refined = materialize(
            _refine_buckets(values, targets, keys, rint(fraction * SPLITS_PER_BUCKET))
        )
        release_materialized(targets)
        targets = refined
    rank_values = _refine_buckets(values, targets, keys, col("_value"))

    return rank_values.groupBy(*keys).agg(
        coalesce(F.max("n_values"), lit(0)).alias("n_values"),
        *[F.max(name).alias(name) for name in ("min_value", "mean_value", "max_value")],
        *[_interpolate(name).alias(name) for name in positions],
    )


def _magnitude(value: Column) -> Column:
    """Return a monotonic log-scale bucket id. All doubles map to fewer than 70,000 buckets."""
    shifted_log2 = log2(F.abs(value)) + 1075
    bucket = signum(value) * rint(shifted_log2 * BUCKETS_PER_DOUBLING)
    return coalesce(bucket, lit(0.0))


def _bucket_stats() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _bucket_contains_rank() -> Column:
    return (col("_rank") - col("_before")).between(1, col("_size"))


def _locate_initial_buckets(
    values: DataFrame, keys: Sequence[str], positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Return one row per group and integer target rank, with the magnitude bucket containing it."""
    buckets = values.groupBy(*keys, "_magnitude").agg(
        *_bucket_stats(), F.sum("_value").alias("_sum")
    )
    running_window = Window.partitionBy(*keys).orderBy("_magnitude")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = buckets.withColumns(
        {
            "_before": F.sum("_size").over(running_window) - col("_size"),
            "n_values": F.sum("_size").over(group_window),
            "min_value": F.min("_low").over(group_window),
            "mean_value": F.sum("_sum").over(group_window)
            / F.sum("_size").over(group_window),
            "max_value": F.max("_high").over(group_window),
        }
    )
    target_positions = [
        struct(
            lit(name).alias("_name"),
            position_fn(col("n_values")).cast("double").alias("_at"),
        )
        for name, position_fn in positions.items()
    ]
    return (
        with_totals.select("*", inline(array(*target_positions)))
        .withColumn("_rank", explode(sequence(floor("_at"), ceil("_at"))))
        .where(_bucket_contains_rank())
        .drop("_sum")
    )


def _refine_buckets(
    values: DataFrame, targets: DataFrame, keys: Sequence[str], split_key: Column
) -> DataFrame:
    """Split each target bucket by ``split_key`` and keep the sub-bucket containing the target rank."""
    target_cols = [
        name for name in targets.columns if name not in ("_size", "_low", "_high")
    ]
    sub_buckets = (
        lookup_join(values, targets, [*keys, "_magnitude"], "inner")
        .where(col("_value").between(col("_low"), col("_high")))
        .groupBy(*target_cols, split_key.alias("_part"))
        .agg(*_bucket_stats())
    )
    running_window = Window.partitionBy(*keys, "_name", "_rank").orderBy("_part")
    n_preceding = col("_before") + F.sum("_size").over(running_window) - col("_size")
    return (
        sub_buckets.withColumn("_before", n_preceding)
        .where(_bucket_contains_rank())
        .drop("_part")
    )


def _interpolate(name: str) -> Column:
    """Return an aggregate that interpolates between the values adjacent to the named position."""
    is_target = col("_name") == name
    lower = F.min(when(is_target, col("_low")))
    upper = F.max(when(is_target, col("_low")))
    weight = F.max(when(is_target, col("_at") % 1))
    return when(lower == upper, lower).otherwise((1 - weight) * lower + weight * upper)

"""Latest-row, top-N and lag operators that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize

TOP_N_SALT_BUCKETS = 1024
MAX_SPLIT_POINTS_PER_TASK = 8


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Partial aggregation means each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based ``position``.

    The top rows of each salt bucket are selected first, which bounds the input to the final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).where(col("position") <= n)

    salted = df.withColumn("_salt", spark_partition_id() % TOP_N_SALT_BUCKETS)
    return take_top_n(
        take_top_n(salted, *keys, "_salt").drop("_salt", "position"), *keys
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each group; ``lag_cols`` maps output to input columns.

    This is ``lag`` for groups of any size. Split points, sampled uniformly by hash, range-partition
    each group into blocks, so larger groups get more blocks. Each split row ends one block and is
    duplicated at the start of the next, so every block's window can be evaluated independently.
    The ``order_by`` columns must uniquely identify a row in its group, and keys must not be null.
    ``df`` is scanned several times, so materialize it first.
    """
    max_splits = MAX_SPLIT_POINTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_sort_key = df.withColumn("_place", struct(*order_by))
    # Sample about max_splits / 2 rows. The choice affects only load balancing, never the result.
    is_sampled = xxhash64(*keys, "_place") % (2 * df.count() // max_splits + 1) == 0
    sampled = with_sort_key.where(is_sampled).select(*keys, "_place").limit(max_splits)
    split_points = sampled.groupBy(*keys).agg(
        sort_array(collect_list("_place")).alias("_cuts")
    )

    # A row's block id is the number of split points before it, found by binary search.
    block_id = col("_block")
    blocks = lookup_join(with_sort_key, materialize(split_points), keys).withColumn(
        "_block", lit(0)
    )
    for exponent in reversed(range(max_splits.bit_length())):
        step = 2**exponent
        is_after_split = get("_cuts", block_id + (step - 1)) < col("_place")
        blocks = blocks.withColumn(
            "_block", when(is_after_split, block_id + step).otherwise(block_id)
        )

    is_split_point = get("_cuts", block_id).eqNullSafe(col("_place"))
    exploded = blocks.withColumn(
        "_repeat", explode(sequence(lit(0), is_split_point.cast("int")))
    )
    block_window = Window.partitionBy(*keys, block_id + col("_repeat")).orderBy(
        *order_by
    )
    lagged = exploded.withColumns(
        {dst: lag(src).over(block_window) for dst, src in lag_cols.items()}
    )
    return lagged.where(col("_repeat") == 0).select(*df.columns, *lag_cols)

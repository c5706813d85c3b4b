"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)


def month_index(date_col: Column | str) -> Column:
    """Convert a date to an integer month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def fill_month_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each missing ``month`` between a key's first and last month.

    ``df`` must have one row per key and month, so the date range bounds each window partition.
    """
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    n_missing = coalesce(month_index(next_month) - month_index("month") - 1, lit(0))
    exploded = df.withColumn("_missing", n_missing).withColumn(
        "_offset", explode(sequence(lit(0), "_missing"))
    )
    value_cols = [name for name in df.columns if name not in (*keys, "month")]
    return exploded.select(
        *keys,
        add_months("month", col("_offset")).alias("month"),
        *[when(col("_offset") == 0, col(name)).alias(name) for name in value_cols],
    )

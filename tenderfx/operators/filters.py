"""Filters that avoid predicate pushdown on columns that are expensive to compute."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    Spark pushes a filter towards the scan by inlining the expressions of the columns it references.
    For parsed columns, this enables no data skipping and repeats the parsing for every reference.
    Exploding each row into zero or one rows gives the same result and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def dropna_without_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without predicate pushdown."""
    return filter_without_pushdown(df, all_not_null(columns))


def explode_without_filter(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode a parsed array that has no null elements, without triggering an inferred filter.

    For a plain ``explode``, Spark infers a non-empty filter, which would parse the array again.
    """
    return df.withColumn(output_col, explode_outer(array_col)).where(
        col(output_col).isNotNull()
    )

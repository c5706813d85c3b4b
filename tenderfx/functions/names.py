"""Helpers for building columns from names and Python values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, like Spark's built-in functions."""
    return named(column) if isinstance(column, str) else column


def literal_map(mapping: Mapping) -> Column:
    """Convert a small dictionary to a literal map column."""
    return create_map(*[lit(item) for pair in mapping.items() for item in pair])

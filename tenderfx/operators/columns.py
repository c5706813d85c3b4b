"""Helpers for aligning DataFrame schemas. Column names are matched exactly."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tenderfx.functions.names import named
from tenderfx.functions.numbers import clean_number


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of the given columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def cast_to_string(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given columns to string, skipping any that are missing."""
    dtypes = dict(df.dtypes)
    to_cast = [name for name in names if dtypes.get(name, "string") != "string"]
    return df.withColumns({name: named(name).cast("string") for name in to_cast})


def cast_to_number(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the given columns with ``clean_number``, skipping any that are missing."""
    to_cast = [name for name in names if name in df.columns]
    return df.withColumns(
        {name: clean_number(named(name).cast("string")) for name in to_cast}
    )


def conform_types(
    df: DataFrame, numeric_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``numeric_cols`` to double and all other columns to string, except those in ``keep``."""
    string_cols = [name for name in df.columns if name not in (*numeric_cols, *keep)]
    return cast_to_number(cast_to_string(df, string_cols), numeric_cols)


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column. Unlike ``withColumnRenamed``, this raises if the column is missing."""
    require_columns(df, [old_name])
    return df.withColumnRenamed(old_name, new_name)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

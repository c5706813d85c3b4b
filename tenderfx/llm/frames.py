"""DataFrame helpers for assigning surrogate keys and joining small results back to wide rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tenderfx.operators.joins import can_broadcast
from tenderfx.session import setting
from tenderfx.sources.storage import materialize, materialize_step

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def raw_text(column: str) -> Column:
    """Return a text column's raw bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def valid_text(column: str) -> Column:
    """Return a text column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_surrogate_key(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique ``key`` that increases with the id.

    Unique, non-null integer ids are used as keys directly. Otherwise the rows are sorted by id
    (nulls last, ties broken by a content hash) and persisted with a monotonically increasing key.
    """
    identifier = col("row")[id_column]
    wrapped = df.select(struct("*").alias("row"))
    if isinstance(df.select(id_column).schema[0].dataType, IntegralType):
        id_counts = wrapped.groupBy(identifier.alias("id")).count()
        if not id_counts.where(col("id").isNull() | (col("count") > 1)).count():
            return wrapped.select(identifier.cast("long").alias("key"), "row")
    # Sorting by source partition id as well avoids skew when many rows are identical.
    sorted_df = wrapped.withColumn("origin", spark_partition_id()).orderBy(
        identifier.asc_nulls_last(), xxhash64(col("row")[content_column]), "origin"
    )
    return persist_to_scratch(
        sorted_df.select(monotonically_increasing_id().alias("key"), "row")
    )


def unwrap(wrapped: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add extra columns, which replace fields of the same name."""
    names = wrapped.schema["row"].dataType.names
    row_columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns = row_columns | {
        name: column.alias(name) for name, column in extra_columns.items()
    }
    return wrapped.select(*columns.values())


def extend(
    df: DataFrame,
    result: Column,
    derive_columns: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Evaluate ``result`` once per row, and add its fields or the output of ``derive_columns``."""
    with_result = df.select(struct("*").alias("row"), result.alias("result"))
    if derive_columns:
        return unwrap(with_result, **derive_columns(with_result.result))
    names = with_result.schema["result"].dataType.names
    return unwrap(with_result, **{name: with_result.result[name] for name in names})


def persist_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and delete its shuffle files immediately."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)


def persist_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Like ``persist_to_scratch``, but also delete the step's intermediate scratch tables."""
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_step(spark, step)


def join_results(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join wide rows to ``results`` on ``key``, which must be unique in ``results``.

    The results are persisted so that their size is known. Small results are broadcast to avoid
    shuffling ``df``; otherwise a shuffle hash join avoids sorting it.
    """
    results = persist_to_scratch(results)
    strategy = "broadcast" if can_broadcast(results) else "shuffle_hash"
    return df.join(results.hint(strategy), "key", how)

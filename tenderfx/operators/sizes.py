"""Size checks that guard broadcasts and collects to the driver."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_COLLECT_ROWS = 20_000
SLOT_BYTES = 8
# Inputs up to this size are coalesced to one partition for measuring, which saves a stage.
SINGLE_TASK_MAX_BYTES = 64 * 1024


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on file sizes for stored tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the uncompressed in-memory size of a value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = octet_length(value.cast("string"))
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes.cast("long"), lit(0)) + SLOT_BYTES


def measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated uncompressed bytes, for which file size is a poor proxy."""
    renamed_df = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType)
        for field in renamed_df.schema
    )
    if planned_bytes(renamed_df) <= SINGLE_TASK_MAX_BYTES:
        renamed_df = renamed_df.coalesce(1)
    n_rows, n_bytes = renamed_df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect values needed to build a query plan, such as column names, tickers or keywords.

    More than ``limit`` rows indicates bad input, so this raises ``ValueError`` instead of truncating.
    """
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected_rows

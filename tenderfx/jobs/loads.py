"""Split a backlog into successive incremental loads."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_loads: int
) -> Iterator[DataFrame]:
    """Split rows into up to ``n_loads`` equal-length windows of arrival time, oldest first.

    An empty input yields one empty load, so that the output tables are still created.
    """
    min_ts, max_ts = df.agg(
        unix_micros(F.min(arrival_col)), unix_micros(F.max(arrival_col))
    ).first()
    if min_ts is None:
        yield df
        return
    window_ends = sorted(
        {min_ts + (max_ts - min_ts) * n // n_loads for n in range(1, n_loads + 1)}
    )
    for lower, upper in pairwise(
        timestamp_micros(lit(micros)) for micros in [min_ts - 1, *window_ends]
    ):
        yield df.where((col(arrival_col) > lower) & (col(arrival_col) <= upper))

"""A month-partitioned upsert table whose merges read and rewrite only the affected partitions."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from tenderfx.operators.ranking import latest_per_key
from tenderfx.operators.sizes import collect_bounded
from tenderfx.sources.batch_tables import BatchTable
from tenderfx.sources.storage import glob_paths, publish_partitions

MAX_MONTH_PARTITIONS = 12 * 10_001

_PARTITION_PATH_PATTERN = re.compile(r"/batch=(\d+)/month=(-?\d+)$")


class MonthlyTable:
    """Stores the most recently merged row per month and key under ``batch=<n>/month=<month>``.

    A month's latest partition is a full snapshot in plain Parquet. Superseded partitions written by
    this instance are deleted one merge later, once a batch replay can no longer need them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], day: str
    ):
        if any(glob_paths(spark, path, "batch=*/part=*")):
            raise ValueError(
                f"{path} holds a change log, not whole months; use a new folder"
            )
        self._batches = BatchTable(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._day = day
        self._removers: dict[str, Callable[[], object]] = {}

    def months_of(self, df: DataFrame) -> list[int]:
        """Return the distinct months (yyyyMM) in a DataFrame that has the table's day column."""
        months = collect_bounded(
            df.select(self._month()).distinct(), "months", MAX_MONTH_PARTITIONS
        )
        return [month for (month,) in months]

    def read(
        self, months: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given months (default: all), optionally as of just before batch ``before``."""
        partitions = self._live_parts(before)
        paths = [
            partitions[month]
            for month in (partitions if months is None else months)
            if month in partitions
        ]
        return self._batches.spark.read.schema(self._schema).parquet(*paths)

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert materialized rows with unique keys. Batch IDs increase, but the last may repeat."""
        for path in self._removers.keys() - self._live_parts(before=batch_id).values():
            if int(_PARTITION_PATH_PATTERN.search(path)[1]) < batch_id:
                self._removers.pop(path)()

        existing = self.read(self.months_of(updates), before=batch_id).withColumn(
            "is_new", lit(False)
        )
        combined = existing.unionByName(updates.withColumn("is_new", lit(True)))
        with_month = combined.withColumn("month", self._month())
        merged = latest_per_key(with_month, ["month", *self._keys], ["is_new"]).drop(
            "is_new"
        )
        writer = merged.hint("rebalance", "month").write.format("parquet")
        folder = self._batches.folder(batch_id)
        self._removers |= publish_partitions(
            updates.sparkSession, writer, folder, "month"
        )

    def _month(self) -> Column:
        return year(self._day) * 100 + F.month(self._day)

    def _live_parts(self, before: int | None) -> dict[int, str]:
        committed_ids = set(self._batches.batch_ids(before))
        paths = glob_paths(self._batches.spark, self._batches.path, "batch=*/month=*")
        matches = sorted(
            map(_PARTITION_PATH_PATTERN.search, paths), key=lambda match: int(match[1])
        )
        return {
            int(match[2]): match.string
            for match in matches
            if int(match[1]) in committed_ids
        }

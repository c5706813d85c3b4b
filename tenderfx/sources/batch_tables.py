"""Parquet tables partitioned by batch ID, for incremental and streaming jobs.

Each batch is a directory that is committed atomically. Writing the same batch ID again overwrites
that batch, so an interrupted job can safely retry its last batch. Each table has a single writer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenderfx.operators.columns import union_by_name
from tenderfx.operators.ranking import latest_per_key
from tenderfx.operators.sizes import planned_bytes
from tenderfx.sources.storage import list_published_names
from tenderfx.sources.tables import write_table

# Compact once change batches reach this fraction of the latest snapshot's size, or this count.
COMPACTION_THRESHOLD = 0.5
MAX_CHANGES = 200


class BatchTable:
    """A table stored as ``<path>/batch=<n>`` directories. Later batches may add columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        ids = [
            int(name.removeprefix("batch="))
            for name in list_published_names(self.spark, self.path)
        ]
        return sorted(n for n in ids if before is None or n < before)

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch atomically and return its rows."""
        return write_table(df, self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no finished batch in {self.path}")
        return self.spark.read.parquet(*map(self.folder, batch_ids), mergeSchema=True)


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key by ``order``, then by batch ID.

    A merge usually writes only the incoming rows, under ``changes``. Once the changes reach the
    compaction threshold, the next merge compacts everything into a new snapshot under
    ``snapshots``. The amortized merge cost therefore scales with batch size, not table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.snapshots = BatchTable(spark, f"{path}/snapshots")
        self.changes = BatchTable(spark, f"{path}/changes")
        self.keys = list(keys)
        self.order = [*order, "merged_in"]

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the batch IDs of committed merges in ascending order."""
        return sorted(self.snapshots.batch_ids(before) + self.changes.batch_ids(before))

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows with unique keys. Batch IDs must increase, but the last may be retried."""
        df = df.withColumn("merged_in", lit(batch_id).cast("long"))
        stored_dfs = self._stored(before=batch_id)
        snapshot_bytes, *change_bytes = (
            map(planned_bytes, stored_dfs) if stored_dfs else [0]
        )
        max_changes_reached = len(self._unfolded_ids(before=batch_id)) >= MAX_CHANGES
        if (
            max_changes_reached
            or sum(change_bytes) >= COMPACTION_THRESHOLD * snapshot_bytes
        ):
            self.snapshots.write(batch_id, self._current([*stored_dfs, df]))
        else:
            self.changes.write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state just before the given batch ID."""
        stored_dfs = self._stored(before)
        if not stored_dfs:
            raise FileNotFoundError(f"no finished batch in {self.snapshots.path}")
        return self._current(stored_dfs).drop("merged_in")

    def _unfolded_ids(self, before: int | None) -> list[int]:
        latest_snapshot_id = max(self.snapshots.batch_ids(before), default=-math.inf)
        return [n for n in self.changes.batch_ids(before) if n > latest_snapshot_id]

    def _stored(self, before: int | None) -> list[DataFrame]:
        """Return the latest snapshot and any later changes, or an empty list if no snapshot."""
        snapshot_ids = self.snapshots.batch_ids(before)
        if not snapshot_ids:
            return []
        snapshot_df = self.snapshots.read(snapshot_ids[-1:])
        change_ids = self._unfolded_ids(before)
        return (
            [snapshot_df, self.changes.read(change_ids)]
            if change_ids
            else [snapshot_df]
        )

    def _current(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        return latest_per_key(union_by_name(dfs), self.keys, self.order)

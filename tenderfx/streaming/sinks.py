"""Exactly-once sinks and the job handle returned by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderfx.sources.batch_tables import UpsertTable
from tenderfx.streaming.state import limit_state_partitions


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads the current contents of its table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<folder>/checkpoint``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/checkpoint")


def append_to_table(
    df: DataFrame, folder: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to the Parquet table ``<folder>/table``."""
    path = f"{folder}/table"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    query = start(writer, folder, every)
    return StreamJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def upsert_to_table(
    aggregates: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamJob:
    """Upsert the updated rows of a low-cardinality aggregation into ``<folder>/table``."""
    table = UpsertTable(aggregates.sparkSession, f"{folder}/table", keys)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda updates, batch_id: table.merge(batch_id, updates)
    )
    with limit_state_partitions(aggregates.sparkSession):
        return StreamJob(start(writer, folder, every), table.read)

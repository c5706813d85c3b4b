"""Streaming state helpers for high key cardinality and skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tenderfx.session import setting

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
MIN_STATE_PARTITIONS = 8

_CONF_LOCK = Lock()


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key.

    Streaming ``dropDuplicates`` has no map-side step, so it shuffles every duplicate. Deduplicating
    within each Arrow batch first adds that step. Only the key columns are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(key: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key).append_column(
            "_n", [np.arange(len(key))]
        )
        first_indices = indexed_keys.group_by(
            key.type.names, use_threads=False
        ).aggregate([("_n", "min")])
        return pa.array(np.isin(indexed_keys["_n"], first_indices["_n_min"]))

    partially_deduplicated = df.where(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    )
    return partially_deduplicated.dropDuplicates(list(keys))


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit queries started in this block to about one state partition per core.

    Each partition has its own state store, which every micro-batch commits regardless of its size.
    """
    max_partitions = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    return _temporary_conf(
        spark,
        SHUFFLE_PARTITIONS_CONF,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), max_partitions),
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this block, unless a state store provider is already set."""
    return _temporary_conf(
        spark,
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value so that a query can copy it on startup."""
    with _CONF_LOCK, setting(spark, key, value):
        yield

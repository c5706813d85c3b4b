"""Lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tenderfx.operators.filters import all_not_null
from tenderfx.operators.sizes import measure_size, planned_bytes
from tenderfx.sources.storage import materialize

MAX_BROADCAST_ROWS_CONF = "spark.tenderfx.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024**2
# Below this plan size estimate, recomputing a lookup table is cheaper than materializing it.
MAX_RECOMPUTE_BYTES = 1024**2
STREAM_SALT_BUCKETS = 32


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and uncompressed size are both within the broadcast limits."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(MAX_BROADCAST_ROWS))
    )
    if planned_bytes(df) > MAX_BROADCAST_BYTES:
        return False
    n_rows, n_bytes = measure_size(df)
    return n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    A lookup table within the size limits is broadcast to avoid shuffling the fact table. Larger
    ones use a salted shuffle join that distributes each skewed key across several tasks.
    """
    if planned_bytes(lookup) > MAX_RECOMPUTE_BYTES:
        lookup = materialize(lookup)
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return _salted_join(facts, lookup, list(keys), how)


def _find_skewed_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more rows than the average shuffle partition, and their salt counts.

    By definition, there are fewer such keys than shuffle partitions.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(facts.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_partition = max(
        (counts.agg(F.sum("_rows")).first()[0] or 0) / n_partitions, 1
    )
    n_salts = ceil(col("_rows") / rows_per_partition).cast("int")
    return counts.where(col("_rows") > rows_per_partition).select(
        *keys, n_salts.alias("_salts")
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if facts.isStreaming:
        # A stream cannot be counted in advance, so treat every key as skewed.
        n_salts = lit(STREAM_SALT_BUCKETS)
    else:
        facts = materialize(facts)
        skewed_keys = broadcast(_find_skewed_keys(facts, keys))
        facts = facts.join(skewed_keys, keys, "left")
        lookup = lookup.join(skewed_keys, keys, "left")
        n_salts = coalesce("_salts", lit(1))
    # Salting by input partition id separates even exact duplicates and is stable on task retries.
    # Null keys never match, so those rows are distributed without replicating the lookup table.
    partition_id = spark_partition_id()
    salt = when(all_not_null(keys), partition_id % n_salts).otherwise(partition_id)
    salted = facts.withColumn("_salt", salt).drop("_salts")
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def recode(
    facts: DataFrame, lookup: DataFrame, key: str, value: str, into: str
) -> DataFrame:
    """Add column ``into`` with the lookup ``value`` for an exact ``key`` match, else the key itself."""
    joined = lookup_join(facts, lookup.select(key, col(value).alias("_recoded")), [key])
    return joined.withColumn(into, coalesce("_recoded", key)).drop("_recoded")

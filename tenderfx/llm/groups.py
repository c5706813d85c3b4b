"""Shared similarity-join helpers: exact-duplicate groups, candidate tiling and component labels.

Similar items collide in many buckets, so enumerating pairs per bucket would emit each pair many
times and be quadratic for a large group. Instead, all buckets with the same minimum key, the
*pivot*, are merged into one *neighbourhood*. Items that share a bucket share a neighbourhood, and
each item belongs to only a few. Neighbourhoods are split into blocks of bounded weight, and each
task compares a *tile* of one or two blocks, so candidate pairs are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tenderfx.llm.frames import persist_to_scratch
from tenderfx.operators.joins import lookup_join

TILE_KEY = "pivot", "low_block", "high_block"


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Map each ``key`` to the minimum key and the number of keys with the same ``fingerprint``.

    Returns ``key``, ``representative`` and ``n_copies``. Null fingerprints never match each other.
    """
    items = items.select("key", "fingerprint")
    duplicate_groups = (
        items.dropna()
        .groupBy("fingerprint")
        .agg(F.min("key").alias("representative"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    return persist_to_scratch(
        lookup_join(items, duplicate_groups, ["fingerprint"]).select(
            "key",
            coalesce("representative", "key").alias("representative"),
            coalesce("n_copies", lit(1)).alias("n_copies"),
        )
    )


def assign_pivots(postings: DataFrame) -> DataFrame:
    """Replace each posting's ``bucket`` with its ``pivot``, the minimum ``key`` with ``leads`` set.

    A candidate pair needs at least one leading posting, so buckets without one are dropped, as are
    single-key buckets. A member has ``leads`` set if it leads in any bucket of the neighbourhood.
    """
    pivots = persist_to_scratch(
        postings.groupBy("bucket")
        .agg(
            F.min(when(col("leads"), col("key"))).alias("pivot"), count("*").alias("n")
        )
        .where("pivot is not null and n > 1")
        .drop("n")
    )
    with_pivot = lookup_join(postings, pivots, ["bucket"], "inner")
    group_columns = with_pivot.drop("bucket", "leads").columns
    return with_pivot.groupBy(*group_columns).agg(F.max("leads").alias("leads"))


def most_frequent_per_pivot(members: DataFrame, column: str) -> DataFrame:
    """Return a column's mode (``main``), its count (``n_main``) and ``n_members`` per ``pivot``."""
    counts = members.groupBy("pivot", column).count().groupBy("pivot")
    return counts.agg(
        F.max(struct("count", column))[column].alias("main"),
        F.max("count").alias("n_main"),
        F.sum("count").alias("n_members"),
    )


def _n_blocks(condition: Column, block_weight: int) -> Column:
    n_by_weight = ceil(
        F.sum(when(condition, col("weight")).otherwise(0)) / block_weight
    )
    return least(n_by_weight, count_if(condition))


def _random_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("pivot", "key"), n_blocks)


def build_single_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split neighbourhoods into single-block tiles, replicating the pivot into every block.

    ``members`` must have ``pivot``, ``key`` and ``weight``. Adds ``block``, ``n_blocks`` and the
    remaining ``TILE_KEY`` columns.
    """
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(lit(True), block_weight).alias("n_blocks")
    )
    with_counts = lookup_join(
        members, block_counts.where("n_blocks > 1"), ["pivot"]
    ).fillna({"n_blocks": 1})
    all_blocks = sequence(lit(0), with_counts.n_blocks - 1)
    hashed_block = _random_block("n_blocks")
    blocks = when(col("key") == col("pivot"), all_blocks).otherwise(array(hashed_block))
    with_block = with_counts.withColumn("block", explode(blocks))
    return with_block.withColumns(
        {"low_block": with_block.block, "high_block": with_block.block}
    )


def build_covering_tiles(
    members: DataFrame, block_weight: int, is_settled: Column | None = None
) -> DataFrame:
    """Build tiles that cover every pair in a neighbourhood, except pairs of two settled members.

    Adds ``block`` and the remaining ``TILE_KEY`` columns. A tile of two different blocks only needs
    cross-block comparisons; each pair is then compared exactly once.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(~is_settled, block_weight).alias("n_open"),
        _n_blocks(is_settled, block_weight).alias("n_settled"),
    )
    non_default_counts = block_counts.where("n_open != 1 or n_settled != 0")
    with_counts = lookup_join(members, non_default_counts, ["pivot"]).fillna(
        {"n_open": 1, "n_settled": 0}
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    block = when(is_settled, n_open + _random_block(n_settled)).otherwise(
        _random_block(n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    with_partner = with_counts.where(n_open > 0).select(
        *members.columns,
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    return with_partner.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    ).drop("partner")


def with_components(
    duplicate_groups: DataFrame, roots: DataFrame, ids: DataFrame
) -> DataFrame:
    """Add ``kept`` and ``component_id`` to exact-duplicate groups.

    ``roots`` are the connected components of the representatives; ``ids`` maps ``key`` to ``id``.
    """
    roots = roots.withColumnRenamed("node", "representative")
    with_root = lookup_join(duplicate_groups, roots, ["representative"])
    with_root = with_root.withColumn("root", coalesce("root", "representative"))
    with_root = persist_to_scratch(
        with_root.withColumn("kept", col("key") == col("root")).join(ids, "key")
    )
    root_ids = with_root.where("kept").select("root", col("id").alias("root_id"))
    referenced_roots = root_ids.join(
        with_root.where("not kept").select("root").distinct(), "root", "left_semi"
    )
    component_id = when(col("kept"), col("id")).otherwise(col("root_id"))
    with_root_id = lookup_join(with_root, referenced_roots, ["root"])
    return with_root_id.select(
        *duplicate_groups.columns, "kept", component_id.alias("component_id")
    )

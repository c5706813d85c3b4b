"""Tests for the generic operators on skewed inputs, checked against brute-force results."""

import math
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from tenderfx.operators.components import connected_components
from tenderfx.operators.joins import MAX_BROADCAST_ROWS_CONF, lookup_join
from tenderfx.operators.order_statistics import (
    compute_order_statistics,
    quantile_position,
)
from tenderfx.operators.ranking import latest_per_key, top_n_per_group, with_lag
from tenderfx.operators.sizes import collect_bounded
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 4,000 rows, of which about 90% have the hot key 0 and 1% have a null key."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 100 > 0, col("id") % 70)
    return spark.range(4000, numPartitions=40).withColumn("key", key)


def get_max_partition_size(df) -> int:
    return max(Counter(rows(df.withColumn("n", spark_partition_id()), "n")).values())


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, no_broadcast):
    def get_join_plan(n_keys: int) -> str:
        return get_physical_plan(
            lookup_join(skewed, spark.range(n_keys).toDF("key"), ["key"])
        )

    with settings(spark, {MAX_BROADCAST_ROWS_CONF: "100"}):
        assert "hashpartitioning" not in get_join_plan(100)
        assert "SortMergeJoin" in get_join_plan(101)


@pytest.mark.parametrize(("n_rows", "n_bytes"), [(6_000_000, 1), (100, 500_000)])
def test_large_highly_compressed_lookup_is_not_broadcast(
    spark, skewed, tmp_path, n_rows, n_bytes
):
    columns = floor(col("id") / 100_000).alias("key"), repeat(lit("x"), n_bytes).alias(
        "x"
    )
    spark.range(n_rows, numPartitions=1).select(*columns).write.parquet(
        f"{tmp_path}/lookup"
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("lookup/*.parquet"))
        < 1_000_000
    )
    joined_df = lookup_join(skewed, spark.read.parquet(f"{tmp_path}/lookup"), ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_salted_join_computes_fact_table_once(spark, skewed, no_broadcast):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    fact_df = skewed.mapInArrow(count_rows, skewed.schema)
    assert lookup_join(fact_df, spark.range(40).toDF("key"), ["key"]).count() == 4000
    assert row_counter.value == 4000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
        assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))
        assert get_max_partition_size(joined_df) < 2000


def test_salted_join_distributes_null_keys(spark, skewed, no_broadcast):
    mostly_null_df = skewed.withColumn("key", nullif("key", lit(0)))
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(mostly_null_df, spark.range(40).toDF("key"), ["key"])
        assert joined_df.count() == 4000
        assert get_max_partition_size(joined_df) < 2000


def test_lag_is_exact_across_partition_boundaries_of_hot_key(spark, skewed):
    events_df = skewed.dropna().withColumn("time", col("id") * 7919 % 13)
    expected = []
    for _, group in groupby(
        sorted(rows(events_df, "key", "time", "id")), lambda row: row[0]
    ):
        expected += pairwise([None, *(row_id for _, _, row_id in group)])

    with settings(spark, NO_COALESCE_CONF):
        lagged_df = with_lag(events_df, ["key"], ["time", "id"], {"previous_id": "id"})
        assert_rows_equal(rows(lagged_df, "previous_id", "id"), expected)
        assert get_max_partition_size(lagged_df) < 2000


def test_top_n_per_group_matches_brute_force(skewed):
    expected = []
    for key, group in groupby(
        sorted(rows(skewed.dropna(), "key", "id")), lambda row: row[0]
    ):
        top_ids = [row_id for _, row_id in group][::-1][:3]
        expected += [
            (key, position, row_id) for position, row_id in enumerate(top_ids, start=1)
        ]
    top_df = top_n_per_group(skewed.dropna(), ["key"], [desc("id")], 3)
    assert_rows_equal(rows(top_df, "key", "position", "id"), expected)


def test_latest_per_key_preserves_nulls_and_treats_null_time_as_oldest(spark):
    df = spark.createDataFrame(
        [
            ("a", None, 9, "x"),
            ("a", 1, 1, "y"),
            ("a", 1, 2, None),
            (None, None, 1, "z"),
        ],
        "key string, time int, id int, note string",
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"])
    assert_rows_equal(latest_df, [("a", 1, 2, None), (None, None, 1, "z")])


@pytest.mark.parametrize("values_per_task", [1_000_000, 3])
def test_order_statistics_match_numpy_quantiles(spark, values_per_task):
    rng = Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 60) for _ in range(501)],
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(2000)] + [1001.0, 1e9],
        "tied": [0.0, -0.0, 5e-324, 7.0] * 50,
        "single": [3.0],
    }
    records = [(key, value) for key, group in groups.items() for value in group]
    records += [("wide", None), ("wide", math.nan), (None, 1.0), ("void", None)]
    probabilities = [0, 0.25, 0.5, 0.999, 1]

    stats_df = compute_order_statistics(
        spark.createDataFrame(records, "key string, value double"),
        "value",
        ["key"],
        {f"q{n}": quantile_position(p) for n, p in enumerate(probabilities)},
        values_per_task,
    )
    actual = {
        key: stats
        for key, *stats in rows(stats_df.drop("min_value", "mean_value", "max_value"))
    }
    assert actual == {
        key: pytest.approx(
            [len(group), *np.quantile(group, probabilities)], rel=1e-14, abs=1e-300
        )
        for key, group in groups.items()
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_connected_components_of_chain_star_and_cycle(request, spark, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    chain = Random(3).sample(range(200), 200 if broadcast else 6)
    star_edges = [(5000, leaf) for leaf in range(1000, 2000)]
    edges = [
        *pairwise(chain),
        *star_edges,
        (7001, 7002),
        (7002, 7000),
        (7000, 7001),
        (9, 9),
        (9000, None),
    ]

    roots_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    components = [chain, [*range(1000, 2000), 5000], [7000, 7001, 7002]]
    assert_rows_equal(
        roots_df,
        [(n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)],
    )


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "ids", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 ids"):
        collect_bounded(spark.range(6), "ids", limit=5)

"""Tests for summary statistics, chart data, sampling and approximate aggregates."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tenderfx.operators import distributions
from tenderfx.plans.distributions import queries
from tenderfx.plans.quality.queries import approx_distinct_counts
from tests.helpers import assert_rows_equal, assert_tables_equal, rows, run_sql

VALUES = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, math.nan]


def table(spark, values):
    return spark.createDataFrame(
        [("a", value) for value in values], "source string, value_usd double"
    )


def test_summary_interpolates_quartiles_and_counts_missing_values(spark):
    summary_df = distributions.summarize(table(spark, VALUES))
    assert_rows_equal(summary_df, [(6, 1.0, 2.25, 3.5, 115 / 6, 4.75, 100.0, 2)])


def test_boxplot_uses_tukey_hinges_instead_of_quartiles(spark):
    assert_rows_equal(
        distributions.compute_boxplot_stats(table(spark, VALUES)),
        [("a", 6, 1.0, 2.0, 3.5, 5.0, 5.0, 1)],
    )


@pytest.mark.parametrize(
    ("values", "edges", "expected"),
    [
        (
            VALUES,
            None,
            [(0, 20, 5), (20, 40, 0), (40, 60, 0), (60, 80, 0), (80, 100, 1)],
        ),
        ([0.0, 1.0, 1 + 1e-8, 1 + 1e-6, 3.0], None, [(0, 1, 3), (1, 2, 1), (2, 3, 1)]),
        ([7.0, 7.0, math.inf], None, [(7, 7, 2)]),
        ([None], None, []),
        (VALUES, [2, 3, 50], [(2, 3, 2), (3, 50, 2)]),
    ],
)
def test_histogram_bins_are_right_closed(spark, values, edges, expected):
    bins = rows(distributions.histogram(table(spark, values), edges=edges))
    assert bins == [
        (bin_number, *bin_row) for bin_number, bin_row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    ("greatest", "width"),
    [(5.6, 1), (5.7, 2), (11.2, 2), (11.3, 5), (28.0, 5), (28.1, 10)],
)
def test_bin_width_increases_just_above_each_threshold(greatest, width):
    assert distributions.compute_bin_edges(8, 0.0, greatest)[:2] == [0, width]


def test_bin_edges_are_exact_decimal_multiples():
    assert distributions.compute_bin_edges(4, 100.3, 100.6) == [
        100.3,
        100.4,
        100.5,
        100.6,
    ]


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    valued_tenders = (
        run_sql("tenders_usd", data_dir).to_pandas().dropna(subset="value_usd")
    )
    result = rows(queries.approx_value_quartiles(spark, data_dir))
    assert {row[0] for row in result} == set(valued_tenders.source)
    for source, n, min_value, *estimates, max_value in result:
        values = np.sort(valued_tenders.value_usd[valued_tenders.source == source])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for p, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates, strict=True):
            rank_bounds = np.clip(
                [math.floor((p - 0.005) * n), math.ceil((p + 0.005) * n) + 1], 1, n
            )
            assert values[rank_bounds[0] - 1] <= estimate <= values[rank_bounds[1] - 1]


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    dated_tenders = (
        run_sql("cleaned_tenders", data_dir).to_pandas().dropna(subset="month")
    )
    years = dated_tenders.month.map(lambda month: f"{month.year:04d}")
    groups = dict(iter(dated_tenders.groupby(["source", years])))
    groups |= {
        (source, "all"): group for source, group in dated_tenders.groupby("source")
    }

    result = rows(approx_distinct_counts(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(groups)
    for source, period, n_rows, *estimates in result:
        group = groups[source, period]
        exact_counts = [
            len(set(group[column].dropna()) - {""}) for column in ("ocid", "buyer_id")
        ]
        assert n_rows == len(group)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_scatter_sample_is_a_representative_subset_of_input(request, spark, data):
    data_dir = request.getfixturevalue(data)
    axis_columns = ["value_usd", "n_tenderers"]
    eligible = (
        run_sql("valued_tenders", data_dir).to_pandas().dropna(subset=axis_columns)
    )
    sample = queries.scatter_sample(spark, data_dir).toPandas().sort_values("row_id")

    assert len(sample.merge(eligible, on=["source", "row_id", *axis_columns])) == len(
        sample
    )
    for source, group in eligible.groupby("source"):
        group_sample = sample[sample.source == source]
        assert group_sample.row_id.is_unique and set(group_sample.n_eligible) == {
            len(group)
        }
        assert list(group_sample.position) == list(range(1, min(200, len(group)) + 1))
        cdf_diffs = [
            (group_sample.value_usd <= v).mean() - (group.value_usd <= v).mean()
            for v in group_sample.value_usd
        ]
        assert np.abs(cdf_diffs).max() <= 0.17


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    population_df = spark.range(3000).withColumn("key", col("id") % 3)
    shuffled_df = population_df.orderBy(desc("id")).repartition(13)
    assert_tables_equal(
        distributions.sample_per_group(population_df, "key", "id", 20),
        distributions.sample_per_group(shuffled_df, "key", "id", 20),
    )


def test_mean_treats_nan_as_null(spark):
    values = [("a", 1.0), ("a", 3.0), ("a", math.nan), ("b", math.nan)]
    df = spark.createDataFrame(values, "source string, value_usd double")
    assert_rows_equal(distributions.mean_by_group(df), [("a", 2, 2.0)])

"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tenderfx.catalog import get_named_queries
from tests.helpers import get_physical_plan, settings

QUERIES = get_named_queries()


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Yield a function returning a query's physical plan for inputs large enough to use all cores."""
    monkeypatch.setattr("tenderfx.sources.tables.ROW_GROUP_BYTES", 1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "tenders_usd",
        "furniture_tenders_usd",
        "furniture_tenders_eur",
        "rate_gap_recovery",
        "currency_conflicts",
        "release_dates_lenient",
        "export_file_audit",
        "panel_closes_flat",
        "panel_missing_currencies",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(
        r"\bExchange|Python|Pandas|Arrow|NestedLoop|Cartesian", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "furniture_tenders_usd",
        "topic_value_by_country",
        "conversion_funnel",
        "missing_rate_report",
        "monthly_spend_by_country",
        "spend_rollup",
        "constant_rate_spend",
        "top_tenders_by_country",
        "process_value_by_country",
        "tenders_usd_daily_rate",
        "rate_gap_recovery",
        "rate_revision_restatement",
        "approx_distinct_counts",
        "value_tenderers_scatter",
    ],
)
def test_tenders_are_scanned_once_and_not_parsed_in_filters(plan, name):
    lines = plan(name).splitlines()
    assert sum("tenders.parquet" in line for line in lines) == 1
    assert not [
        line
        for line in lines
        if re.search(r"- Filter .*(regexp_replace|timestamp)", line)
    ]


def test_unused_columns_are_pruned(plan):
    assert "ReadSchema: struct<source_file:string>" in plan("count_by_source")
    assert "tender_description" not in plan("tenders_usd")


def test_ticker_and_date_filters_are_pushed_down_to_quote_scan(plan):
    (pushed_filters,) = re.findall(
        r"fx_quotes.*PushedFilters: (.*), ReadSchema", plan("daily_quote_bars")
    )
    assert "In(ticker" in pushed_filters
    assert "GreaterThanOrEqual(quote_date,2020-01-01)" in pushed_filters
    assert "LessThan(quote_date,2025-12-31)" in pushed_filters


def test_top_n_limit_is_applied_before_first_shuffle(plan):
    pre_shuffle_plan = plan("top_tenders_by_country").split(" Exchange ")[-1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_small_file_is_repartitioned_for_expensive_query(spark, sample_dir):
    is_repartitioned = "Exchange" in get_physical_plan(
        QUERIES["export_file_audit"](spark, sample_dir)
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 2)

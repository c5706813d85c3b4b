"""Tests for daily, monthly and cross rates, using small inputs with known results."""

from datetime import date

import pytest

from tenderfx.operators import cross_rates, rate_layouts, rate_series
from tenderfx.operators.quotes import STUDY_PERIOD, get_latest_bars
from tenderfx.plans.rates import steps
from tenderfx.sources import standard_lookups
from tests.helpers import assert_rows_equal, rows, run_sql, utc

D1, D2, D3 = (date(2021, 1, day) for day in (4, 5, 6))
MONTHLY_RATE_COLUMNS = ("currency", "month", "rate_units_per_usd")


@pytest.fixture
def ticker_map(spark):
    tickers = [(f"{code}=X", code, "primary") for code in ("NGN", "KES")]
    tickers += [(f"USD{code}=X", code, "fallback") for code in ("NGN", "KES")]
    tickers += [("EUR=X", "EUR", "extra")]
    return spark.createDataFrame(
        tickers, "ticker string, currency string, ticker_role string"
    )


def closes(spark, *records):
    return spark.createDataFrame(
        list(records), "ticker string, quote_date date, close_rate double"
    )


def test_fallback_ticker_supplies_missing_series_on_primary_calendar(spark, ticker_map):
    primary = [("NGN=X", D1, 1.0), ("NGN=X", D2, None)]
    fallback = [("USDNGN=X", D2, 9.0), ("USDKES=X", D2, 5.0), ("USDKES=X", D3, 6.0)]
    assert_rows_equal(
        rate_series.build_daily_rates(
            closes(spark, *primary, *fallback), ticker_map, include_usd=False
        ),
        [
            (D1, "NGN", 1.0, "primary"),
            (D2, "NGN", None, "primary"),
            (D1, "KES", None, "fallback"),
            (D2, "KES", 5.0, "fallback"),
        ],
    )


def test_calendar_uses_fallback_dates_when_no_primary_series_exists(spark, ticker_map):
    daily_df = rate_series.build_daily_rates(
        closes(spark, ("USDKES=X", D3, 6.0), ("EUR=X", D1, 1.0)), ticker_map
    )
    assert_rows_equal(
        daily_df, [(D3, "KES", 6.0, "fallback"), (D3, "USD", 1.0, "base")]
    )


def test_month_without_quotes_has_null_rate_even_for_usd(spark, ticker_map):
    daily_closes = [(D1, 1.0), (D2, None), (D3, 3.0), (date(2021, 3, 2), 5.0)]
    monthly_df = rate_series.monthly_rates(
        closes(spark, *[("NGN=X", *record) for record in daily_closes]), ticker_map
    )
    expected_rates = {"NGN": [2.0, None, 5.0], "USD": [1.0, None, 1.0]}
    assert rows(rate_layouts.sort_rates(monthly_df)) == [
        (currency, date(2021, month, 1), rate)
        for currency, rates in expected_rates.items()
        for month, rate in enumerate(rates, start=1)
    ]


def test_cross_rate_uses_same_day_usd_legs(spark, ticker_map):
    quotes_df = spark.createDataFrame(
        [
            ("NGN=X", D1, utc(2021, 1, 4), 1.0),
            ("NGN=X", D1, utc(2021, 3, 1), 400.0),
            ("EUR=X", D1, utc(2021, 1, 4), 0.8),
            ("NGN=X", D2, utc(2021, 1, 5), 500.0),
        ],
        "ticker string, quote_date date, fetched_at timestamp, close_rate double",
    )
    requests_df = spark.createDataFrame(
        [(D1, "NGN", "EUR"), (D2, "NGN", "EUR")],
        "quote_date date, base_currency string, dest_currency string",
    )
    result_df = cross_rates.with_cross_rate(
        requests_df, cross_rates.build_usd_legs(quotes_df, ticker_map)
    )
    assert_rows_equal(rows(result_df, "quote_date", "rate"), [(D1, 0.002), (D2, None)])


def test_default_lookups_match_sample_tables(spark, sample_dir):
    expected_df = spark.read.parquet(f"{sample_dir}/ticker_map.parquet").where(
        "ticker_role <> 'extra'"
    )
    assert_rows_equal(
        standard_lookups.build_default_ticker_map(spark), rows(expected_df)
    )
    assert (
        dict(rows(standard_lookups.build_default_legend(spark)))["85_main.csv"]
        == "Ghana"
    )


def test_empty_ticker_list_returns_no_bars(spark, sample_dir):
    quotes_df = spark.read.parquet(f"{sample_dir}/fx_quotes.parquet")
    assert get_latest_bars(quotes_df, [], STUDY_PERIOD).isEmpty()


def test_wide_rates_unpivot_to_long_table(spark, sample_dir):
    wide_df = steps.write_rates_wide(spark, sample_dir)
    assert wide_df.columns == ["month", *rate_layouts.COLUMN_ORDER]
    expected = rows(run_sql("sort_rates", sample_dir), *MONTHLY_RATE_COLUMNS)
    assert_rows_equal(
        rows(rate_layouts.wide_to_long(wide_df), *MONTHLY_RATE_COLUMNS), expected
    )


def test_extra_currency_columns_are_ordered_after_known_currencies(spark, sample_dir):
    wide_df = steps.order_currency_columns(spark, sample_dir)
    assert wide_df.columns == [
        "month",
        *rate_layouts.COLUMN_ORDER,
        "EUR",
        "GBP",
        "INR",
        "TZS",
    ]

    daily_rates = (
        run_sql("cross_rates_daily", sample_dir)
        .to_pandas()
        .query("base_currency == 'USD'")
    )
    months = daily_rates.quote_date.map(lambda day: day.replace(day=1))
    means = daily_rates.groupby(["dest_currency", months]).rate.mean()
    long_df = rate_layouts.wide_to_long(wide_df).dropna()
    assert_rows_equal(
        rows(long_df, *MONTHLY_RATE_COLUMNS),
        [(*key, mean) for key, mean in means.items()],
    )


def test_monthly_average_ignores_nan(spark):
    records = [("KES", D1, 1.0), ("KES", D2, 3.0), ("KES", D3, float("nan"))]
    schema = "currency string, quote_date date, rate_units_per_usd double"
    daily_df = spark.createDataFrame(records, schema)
    assert_rows_equal(
        rate_series.compute_monthly_average(daily_df), [("KES", date(2021, 1, 1), 2.0)]
    )

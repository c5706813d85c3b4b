"""Queries for deduplicated quotes, close prices from downloads and quote quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession

from tenderfx.jobs.rates import extract_close_prices
from tenderfx.operators import panels, quote_checks
from tenderfx.operators.quotes import (
    PRICE_COLUMNS,
    STUDY_PERIOD,
    list_tickers,
    get_latest_bars,
    get_latest_closes,
    with_currency,
)
from tenderfx.operators.rate_series import map_closes_to_currencies
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.storage import create_scratch_dir


def daily_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched OHLC bar per mapped ticker and day in the study period."""
    inputs = Inputs(spark, data_dir)
    bars_df = get_latest_bars(
        inputs.quotes, list_tickers(inputs.ticker_map), STUDY_PERIOD
    )
    return with_currency(bars_df, inputs.ticker_map).select(
        "ticker", "quote_date", "currency", "fetched_at", *PRICE_COLUMNS, "n_fetches"
    )


def panel_closes_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close prices and their currencies from downloads with a two-level header."""
    return _load_panel_closes(Inputs(spark, data_dir), panels.has_nested_header())


def panel_closes_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close prices and their currencies from downloads with a flat field-ticker header."""
    return _load_panel_closes(Inputs(spark, data_dir), ~panels.has_nested_header())


def _load_panel_closes(inputs: Inputs, layout_filter: Column) -> DataFrame:
    error_path = f"{create_scratch_dir(inputs.spark, 'downloads')}/errors"
    closes_df = extract_close_prices(inputs.downloads.where(layout_filter), error_path)
    return with_currency(closes_df, inputs.ticker_map).select(
        "download_id", "quote_date", "ticker", "currency", "close_rate"
    )


def panel_missing_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required currencies missing from each download, with their fallback tickers."""
    inputs = Inputs(spark, data_dir)
    return panels.find_missing_currencies_per_download(
        inputs.downloads, inputs.ticker_map
    )


def quote_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier closes that deviate enough from the local median to distort a monthly mean."""
    flagged_df = quote_checks.flag_close_spikes(
        get_latest_closes(Inputs(spark, data_dir).quotes)
    )
    return flagged_df.where("is_spike").select(
        "ticker", "quote_date", "close_rate", "local_median"
    )


def monthly_rate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of each ticker's closes around its monthly mean."""
    return quote_checks.compute_monthly_dispersion(
        get_latest_closes(Inputs(spark, data_dir).quotes)
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weekdays on which a ticker has no close."""
    return quote_checks.find_weekday_gaps(
        get_latest_closes(Inputs(spark, data_dir).quotes)
    )


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged rates, typical of managed currencies and stale feeds."""
    return quote_checks.find_stale_runs(
        get_latest_closes(Inputs(spark, data_dir).quotes)
    )


def fallback_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly deviation between each currency's fallback and primary tickers."""
    inputs = Inputs(spark, data_dir)
    return quote_checks.compute_fallback_deviation(
        map_closes_to_currencies(get_latest_closes(inputs.quotes), inputs.ticker_map)
    )


def despiked_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean closes excluding spikes and compare them with the unfiltered means."""
    return quote_checks.compute_despiked_means(
        get_latest_closes(Inputs(spark, data_dir).quotes)
    )

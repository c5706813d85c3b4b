"""Individual pipeline steps for reading quotes."""

from pyspark.sql import Column, DataFrame, SparkSession

from tenderfx.jobs.rates import extract_close_prices
from tenderfx.operators.panels import has_nested_header
from tenderfx.operators.quotes import (
    STUDY_PERIOD,
    list_tickers,
    select_quotes,
    with_currency,
)
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.storage import create_scratch_dir


def scan_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetched quotes for mapped tickers in the study period."""
    inputs = Inputs(spark, data_dir)
    return select_quotes(inputs.quotes, list_tickers(inputs.ticker_map), STUDY_PERIOD)


def map_ticker_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the currency to each fetched close, defaulting to the ticker name if it is unmapped."""
    inputs = Inputs(spark, data_dir)
    mapped_df = with_currency(inputs.quotes, inputs.ticker_map)
    return mapped_df.select("ticker", "currency", "quote_date", "close_rate")


def extract_close_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract close prices by ticker from downloads with a two-level header."""
    return _load_validated_closes(Inputs(spark, data_dir), has_nested_header())


def extract_close_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract close prices by ticker from downloads with a flat field-ticker header."""
    return _load_validated_closes(Inputs(spark, data_dir), ~has_nested_header())


def _load_validated_closes(inputs: Inputs, layout_filter: Column) -> DataFrame:
    error_path = f"{create_scratch_dir(inputs.spark, 'downloads')}/errors"
    return extract_close_prices(inputs.downloads.where(layout_filter), error_path).drop(
        "fetched_at"
    )

"""Parsing of quote downloads in the feed's wide format, where columns vary by download.

A *nested* header identifies each column by field and ticker; a *flat* header combines both in one
label. Close columns are resolved once per download, and only their cells are exploded into rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from tenderfx.functions.numbers import nan_to_null
from tenderfx.functions.text import empty_to_null
from tenderfx.operators.filters import explode_without_filter
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.quotes import FALLBACK, PRIMARY, list_tickers
from tenderfx.operators.ranking import latest_per_key

# Patterns for close column labels in a flat header; the capture group is the ticker.
FLAT_CLOSE_PATTERNS = (r"^Close[_\- ]([^ ]*=X)\z", r"^([^ ]*=X) Close\z")


def has_nested_header() -> Column:
    """Return a condition that is true for downloads with a two-level header."""
    return col("column_tickers").isNotNull()


def _close_columns() -> Column:
    """Return an array with the ``position`` and ``ticker`` of each close column in a download."""

    def parse_label(label: Column, position: Column) -> Column:
        nested_ticker = when(label == "Close", get("column_tickers", position))
        flat_tickers = [
            empty_to_null(regexp_extract(label, regex, 1))
            for regex in FLAT_CLOSE_PATTERNS
        ]
        ticker = when(has_nested_header(), nested_ticker).otherwise(
            coalesce(*flat_tickers)
        )
        return struct(position.alias("position"), ticker.alias("ticker"))

    return F.filter(
        transform("column_labels", parse_label), lambda c: c["ticker"].isNotNull()
    )


def extract_closes(panels: DataFrame) -> DataFrame:
    """Return one row per download, non-null date and close column; NaN or missing cells are null."""
    with_close_cols = panels.withColumn("closes", _close_columns())
    days = with_close_cols.select(
        "download_id", "fetched_at", "closes", inline("day_rows")
    )
    cells = explode_without_filter(
        days.where(col("quote_date").isNotNull()), "closes", "column"
    )
    close = nan_to_null(get("cells", col("column.position"))).alias("close_rate")
    return cells.select(
        "download_id", "fetched_at", "quote_date", "column.ticker", close
    )


def deduplicate_panel_closes(closes: DataFrame) -> DataFrame:
    """Keep the latest download's close per ticker and day, breaking ties by the highest close."""
    order_by = ["fetched_at", "download_id", "close_rate"]
    return latest_per_key(closes, ["ticker", "quote_date"], order_by)


def find_invalid_downloads(panels: DataFrame) -> DataFrame:
    """The downloads that have days but no close column. An empty download is no error."""
    invalid = panels.where(
        (array_size("day_rows") > 0) & (array_size(_close_columns()) == 0)
    )
    error = when(has_nested_header(), "no Close field").otherwise(
        "no recognised close label"
    )
    return invalid.select("download_id", "fetched_at", error.alias("error"))


def find_missing_currencies_per_download(
    panels: DataFrame, ticker_map: DataFrame
) -> DataFrame:
    """Return the currencies missing a primary ticker in each download, with their fallback ticker."""
    primaries = ticker_map.where(col("ticker_role") == PRIMARY).select(
        "ticker", "currency"
    )
    fallbacks = ticker_map.where(col("ticker_role") == FALLBACK).select(
        "currency", col("ticker").alias("fallback_ticker")
    )
    expected = lit(list_tickers(primaries)).cast("array<string>")
    has_dates = array_max("day_rows.quote_date").isNotNull()
    missing = when(
        has_dates, array_except(expected, _close_columns()["ticker"])
    ).otherwise(expected)
    exploded = panels.select("download_id", explode(missing).alias("ticker"))
    enriched = lookup_join(
        lookup_join(exploded, primaries, ["ticker"]), fallbacks, ["currency"]
    )
    return enriched.select("download_id", "currency", "fallback_ticker")

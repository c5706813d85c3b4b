"""Deduplication of the quote log, keeping the latest fetch for each ticker and day.

The log grows with every fetch, but the deduplicated closes grow only with tickers and days. All rate
processing therefore starts with this aggregation, so the date range bounds later per-ticker windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from tenderfx.functions.numbers import nan_to_null
from tenderfx.operators.joins import recode
from tenderfx.operators.sizes import collect_bounded

PRICE_COLUMNS = ("open_rate", "high_rate", "low_rate", "close_rate")

# The roles of a currency's tickers, in order of preference.
PRIMARY, FALLBACK, EXTRA = TICKER_ROLES = ("primary", "fallback", "extra")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2020, 1, 1)
    end: date = date(2025, 12, 31)

    def covers(self, date_col: str = "quote_date") -> Column:
        """Return a condition that is true when ``date_col`` is within the period."""
        return (col(date_col) >= self.start) & (col(date_col) < self.end)


STUDY_PERIOD = Period()


def list_tickers(ticker_map: DataFrame) -> list[str]:
    """Collect all mapped tickers into a list that can be used for predicate pushdown."""
    return [
        ticker for (ticker,) in collect_bounded(ticker_map.select("ticker"), "tickers")
    ]


def select_quotes(
    quotes: DataFrame, tickers: Sequence[str], period: Period
) -> DataFrame:
    """Filter quotes by ticker and period. An empty ticker list returns no rows."""
    return quotes.where(col("ticker").isin(list(tickers)) & period.covers())


def standing_price(name: str) -> Column:
    """Return an aggregate for the latest fetched price, even if it is null; NaN becomes null."""
    return nan_to_null(max_by(name, "fetched_at")).alias(name)


def get_latest_closes(quotes: DataFrame) -> DataFrame:
    """Return the timestamp and close of the latest fetch for each ticker and day."""
    return quotes.groupBy("ticker", "quote_date").agg(
        F.max("fetched_at").alias("fetched_at"), standing_price("close_rate")
    )


def get_latest_bars(
    quotes: DataFrame, tickers: Sequence[str], period: Period
) -> DataFrame:
    """Return the latest OHLC bar and the fetch count for each ticker and day."""
    filtered = select_quotes(quotes, tickers, period)
    deduplicated = filtered.dropDuplicates(["ticker", "quote_date", "fetched_at"])
    return deduplicated.groupBy("ticker", "quote_date").agg(
        F.max("fetched_at").alias("fetched_at"),
        *map(standing_price, PRICE_COLUMNS),
        count("*").alias("n_fetches"),
    )


def with_currency(quotes: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Add each ticker's ``currency``, falling back to the ticker itself if it is unmapped."""
    return recode(quotes, ticker_map, key="ticker", value="currency", into="currency")

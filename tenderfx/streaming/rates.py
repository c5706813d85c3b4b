"""Streaming jobs over the live quote feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    dayofmonth,
    lit,
    max_by,
    trunc,
    try_divide,
    when,
)

from tenderfx.functions.numbers import is_positive_finite, nan_to_null
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.quotes import with_currency
from tenderfx.operators.ranking import latest_per_key
from tenderfx.streaming.sinks import StreamJob, upsert_to_table


def start_monthly_rates_stream(
    quotes: DataFrame, ticker_map: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each ticker's monthly mean closing rate as later fetches revise individual days.

    Averaging the latest values would need two chained aggregations, which update mode does not
    support. Instead, each month's state has one aggregate per day, holding its latest fetched close.
    """
    daily_closes = [
        nan_to_null(max_by("close_rate", when(col("day") == day, col("fetched_at"))))
        for day in range(1, 32)
    ]
    with_date_parts = quotes.withColumns(
        {"month": trunc("quote_date", "month"), "day": dayofmonth("quote_date")}
    )
    monthly_closes = with_date_parts.groupBy("ticker", "month").agg(
        array_compact(array(*daily_closes)).alias("closes")
    )
    n_days = array_size("closes").cast("long")
    total = aggregate("closes", lit(0.0), lambda acc, close: acc + close)
    enriched = with_currency(monthly_closes, ticker_map)
    monthly_means = enriched.withColumns(
        {"n_days": n_days, RATE_COLUMN: try_divide(total, n_days)}
    ).drop("closes")
    return upsert_to_table(monthly_means, ["ticker", "month"], folder, every)


def start_latest_rates_stream(
    quotes: DataFrame, ticker_map: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each mapped ticker's latest valid close, ranked by quote date, then fetch time."""
    valid_quotes = quotes.where(is_positive_finite("close_rate"))
    mapped_quotes = lookup_join(valid_quotes, ticker_map, ["ticker"], "inner").select(
        "ticker", "currency", "quote_date", "fetched_at", "close_rate"
    )
    latest_rates = latest_per_key(
        mapped_quotes, ["ticker"], ["quote_date", "fetched_at"]
    )
    return upsert_to_table(latest_rates, ["ticker"], folder, every)

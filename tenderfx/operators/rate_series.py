"""Build daily and monthly rates per US dollar from deduplicated closing quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from tenderfx.functions.names import literal_map
from tenderfx.functions.numbers import nan_to_null
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.months import fill_month_gaps
from tenderfx.operators.quotes import FALLBACK, PRIMARY
from tenderfx.operators.sizes import collect_bounded
from tenderfx.sources.storage import materialize

BASE_CURRENCY = "USD"


def map_closes_to_currencies(
    closes_df: DataFrame, ticker_map_df: DataFrame
) -> DataFrame:
    """Return the closes of mapped tickers as currency rates, with the ticker role as ``origin``."""
    return lookup_join(closes_df, ticker_map_df, ["ticker"], "inner").select(
        "quote_date",
        "currency",
        col("close_rate").alias(RATE_COLUMN),
        col("ticker_role").alias("origin"),
    )


def find_missing_currencies(
    mapped_df: DataFrame, ticker_map_df: DataFrame
) -> DataFrame:
    """Return the expected currencies with no primary series. An all-null series counts as present."""
    expected_df = ticker_map_df.where(
        col("ticker_role").isin(PRIMARY, FALLBACK)
    ).select("currency")
    present_df = mapped_df.where(col("origin") == PRIMARY).select("currency").distinct()
    return lookup_join(expected_df.distinct(), present_df, ["currency"], "left_anti")


def select_fallback_series(mapped_df: DataFrame, ticker_map_df: DataFrame) -> DataFrame:
    """Return the fallback series for currencies that have no primary series."""
    fallback_df = mapped_df.where(col("origin") == FALLBACK)
    return lookup_join(
        fallback_df,
        find_missing_currencies(mapped_df, ticker_map_df),
        ["currency"],
        "left_semi",
    )


def merge_fallback_series(mapped_df: DataFrame) -> DataFrame:
    """Merge primary and fallback series into one nullable rate per currency and calendar date.

    A fallback only replaces an entirely missing series and never fills gaps. The calendar uses the
    dates of the primary series, or those of the fallbacks if there is no primary series at all.
    """
    by_currency = mapped_df.where(col("origin").isin(PRIMARY, FALLBACK)).groupBy(
        "currency"
    )
    preferred_origin = when(bool_or(col("origin") == PRIMARY), PRIMARY).otherwise(
        FALLBACK
    )
    origin_by_currency = dict(
        collect_bounded(by_currency.agg(preferred_origin), "currencies")
    )

    calendar_origin = PRIMARY if PRIMARY in origin_by_currency.values() else FALLBACK
    calendar_df = (
        mapped_df.where(col("origin") == calendar_origin)
        .select("quote_date")
        .distinct()
    )
    origin_map = literal_map(origin_by_currency).cast("map<string, string>")
    spine_df = calendar_df.select(
        "quote_date", explode(origin_map).alias("currency", "origin")
    )
    return spine_df.join(mapped_df, spine_df.columns, "left").select(*mapped_df.columns)


def add_base_currency(daily_df: DataFrame) -> DataFrame:
    """Add a USD rate of 1.0 for every date in the table, replacing any existing USD series."""
    non_usd_rate = when(
        col("currency") != BASE_CURRENCY, struct("currency", RATE_COLUMN, "origin")
    )
    usd_fields = {"currency": BASE_CURRENCY, RATE_COLUMN: 1.0, "origin": "base"}
    usd_rate = struct(*[lit(value).alias(name) for name, value in usd_fields.items()])
    # Each array is bounded at one rate per mapped currency. Unlike a union, this scans only once.
    by_date_df = daily_df.groupBy("quote_date").agg(
        collect_list(non_usd_rate).alias("rates")
    )
    return by_date_df.select("quote_date", inline(array_append("rates", usd_rate)))


def build_daily_rates(
    closes_df: DataFrame, ticker_map_df: DataFrame, include_usd: bool = True
) -> DataFrame:
    """Build the daily rate table from primary series, fallbacks for missing ones and optionally USD."""
    merged_df = merge_fallback_series(
        materialize(map_closes_to_currencies(closes_df, ticker_map_df))
    )
    if include_usd:
        return add_base_currency(merged_df)
    return merged_df.where(col("currency") != BASE_CURRENCY)


def compute_monthly_average(daily_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean rate per currency and calendar month, ignoring nulls and NaN."""
    month = trunc("quote_date", "month").alias("month")
    return daily_df.groupBy("currency", month).agg(
        avg(nan_to_null(RATE_COLUMN)).alias(RATE_COLUMN)
    )


def monthly_rates(
    closes_df: DataFrame, ticker_map_df: DataFrame, include_usd: bool = True
) -> DataFrame:
    """Build the monthly rate table, with a null rate for months without quotes."""
    monthly_df = compute_monthly_average(
        build_daily_rates(closes_df, ticker_map_df, include_usd)
    )
    return fill_month_gaps(monthly_df, ["currency"])


def upsert_monthly_rates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert monthly rates and record each row's ``action``. A null never overwrites a rate."""
    old_df = existing_df.select("currency", "month", struct(RATE_COLUMN).alias("old"))
    new_df = updates_df.select("currency", "month", struct(RATE_COLUMN).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col(f"new.{RATE_COLUMN}").isNotNull(), "updated")
        .otherwise("kept")
    )
    return old_df.join(new_df, ["currency", "month"], "full").select(
        "currency",
        "month",
        coalesce(f"new.{RATE_COLUMN}", f"old.{RATE_COLUMN}").alias(RATE_COLUMN),
        action.alias("action"),
    )

"""Determine the required exchange rates and resolve rate requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tenderfx.functions.dates import parse_date_key
from tenderfx.operators.conversion import RATE_COLUMN, has_usable_rate
from tenderfx.operators.cross_rates import (
    CURRENCY_PAIR_COLUMNS,
    get_latest_common_dates,
    with_cross_rate,
)
from tenderfx.operators.filters import dropna_without_pushdown
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.quote_checks import flag_spikes

RATE_KEY = ("currency", "month")


def select_rate_keys(parsed_df: DataFrame) -> DataFrame:
    """Select the currency and month of each tender where both are non-null."""
    return dropna_without_pushdown(parsed_df.select(*RATE_KEY), RATE_KEY)


def aggregate_required_rates(parsed_df: DataFrame) -> DataFrame:
    """Return the tender count and total amount for each non-null (currency, month) key."""
    grouped = dropna_without_pushdown(parsed_df, RATE_KEY).groupBy(*RATE_KEY)
    return grouped.agg(
        count("*").alias("n_tenders"), F.sum("amount").alias("total_amount")
    )


def count_requests(required_df: DataFrame) -> DataFrame:
    """Return one row with the number of requests before and after deduplication."""
    return required_df.agg(
        coalesce(F.sum("n_tenders"), lit(0)).alias("n_requests"),
        count("*").alias("n_distinct_requests"),
    )


def find_missing_rates(required_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return the required keys that have no usable monthly rate, with a ``reason`` column."""
    rate_keys_df = rates_df.select(*RATE_KEY, has_usable_rate().alias("is_usable"))
    currencies_df = rates_df.select("currency", lit(True).alias("is_known")).distinct()
    reason = (
        when(col("is_known").isNull(), "unknown_currency")
        .when(col("is_usable").isNull(), "month_absent")
        .when(~col("is_usable"), "unusable_rate")
    )
    joined_df = lookup_join(
        lookup_join(required_df, rate_keys_df, RATE_KEY), currencies_df, ["currency"]
    )
    flagged_df = joined_df.withColumn("reason", reason).drop("is_usable", "is_known")
    return flagged_df.where(col("reason").isNotNull())


def compute_suspect_rate_exposure(
    required_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Return the required keys whose rate is usable but an outlier among neighbouring months.

    These rates convert without error, so the total at the local median is included to show the impact.
    """
    month_window = Window.partitionBy("currency").orderBy("month")
    spikes_df = flag_spikes(
        rates_df.where(has_usable_rate()), RATE_COLUMN, month_window
    ).where("is_spike")
    return dropna_without_pushdown(
        lookup_join(required_df, spikes_df, RATE_KEY), [RATE_COLUMN]
    ).select(
        *RATE_KEY,
        RATE_COLUMN,
        "local_median",
        "n_tenders",
        try_divide("total_amount", RATE_COLUMN).alias("total_usd"),
        try_divide("total_amount", "local_median").alias("total_usd_at_median"),
    )


def with_month_start_rate(
    df: DataFrame, legs_df: DataFrame, dest_currency: str = "EUR"
) -> DataFrame:
    """Add ``rate``: units of ``dest_currency`` per unit of ``currency`` on the first of ``month``."""
    requests_df = df.withColumns(
        {
            "base_currency": col("currency"),
            "dest_currency": lit(dest_currency),
            "quote_date": col("month"),
        }
    )
    return with_cross_rate(requests_df, legs_df).select(*df.columns, "rate")


def resolve_requests(requests_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Resolve each ``request_id`` once, using its exact date or the latest date if it has none.

    ``status`` is ``resolved``, ``no_rate``, or ``bad_request`` for a null currency or an
    unparseable date.
    """
    use_latest = col("request_date").isNull()
    latest_df = get_latest_common_dates(requests_df.where(use_latest), legs_df)
    quote_date = when(use_latest, col("latest_date")).otherwise(
        parse_date_key("request_date")
    )
    dated_df = lookup_join(
        requests_df.distinct(), latest_df, CURRENCY_PAIR_COLUMNS
    ).withColumn("quote_date", quote_date)

    has_null_currency = col("base_currency").isNull() | col("dest_currency").isNull()
    is_invalid = has_null_currency | (~use_latest & col("quote_date").isNull())
    is_resolved = col("rate").isNotNull()
    status = (
        when(is_invalid, "bad_request")
        .when(is_resolved, "resolved")
        .otherwise("no_rate")
    )
    return with_cross_rate(dated_df, legs_df).select(
        "request_id",
        status.alias("status"),
        when(is_resolved, col("quote_date")).alias("quote_date"),
        "rate",
    )

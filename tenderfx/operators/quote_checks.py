"""Quality checks on deduplicated closes: spikes, gaps, stale runs, dispersion and ticker divergence.

All checks expect one row per ticker and day, so the date range bounds each per-ticker window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    floor,
    get,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    pmod,
    sort_array,
    sqrt,
    trunc,
    try_divide,
    when,
)

from tenderfx.functions.numbers import finite, is_positive_finite
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.quotes import FALLBACK, PRIMARY

REFERENCE_MONDAY = date(1970, 1, 5)


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("quote_date")


def _median_of_sorted(array_col: str) -> Column:
    n = array_size(array_col)
    lower = get(array_col, ((n - 1) / 2).cast("int"))
    upper = get(array_col, (n / 2).cast("int"))
    return (lower + upper) / 2


def flag_spikes(
    df: DataFrame,
    value: str,
    window: WindowSpec,
    neighbours: int = 5,
    factor: float = 2,
) -> DataFrame:
    """Keep the rows with finite values and add ``local_median`` and ``is_spike``.

    A value is a spike if it is non-positive or differs from the rolling median by a ratio of more
    than ``factor``. The median covers the value itself and up to ``neighbours`` values on each side.
    """
    window_values = collect_list(value).over(
        window.rowsBetween(-neighbours, neighbours)
    )
    median = col("local_median")
    current = col(value)
    return (
        df.where(finite(value).isNotNull())
        .withColumn("local_median", sort_array(window_values))
        .withColumn("local_median", _median_of_sorted("local_median"))
        .withColumn(
            "is_spike",
            (current <= 0) | ~current.between(median / factor, median * factor),
        )
    )


def flag_close_spikes(closes: DataFrame) -> DataFrame:
    """Apply ``flag_spikes`` to each ticker's daily closes."""
    return flag_spikes(closes, "close_rate", _ticker_date_window())


def compute_monthly_dispersion(closes: DataFrame) -> DataFrame:
    """Compute the mean, median, range, last close and daily volatility per ticker and month.

    Volatility is the root mean square of the log returns within the month.
    """
    valid_closes = closes.where(is_positive_finite("close_rate"))
    month_window = Window.partitionBy("ticker", "month").orderBy("quote_date")
    log_return = log(col("close_rate") / lag("close_rate").over(month_window))
    return (
        valid_closes.withColumn("month", trunc("quote_date", "month"))
        .withColumn("log_return", log_return)
        .groupBy("ticker", "month")
        .agg(
            count("*").alias("n_days"),
            avg("close_rate").alias("mean_close"),
            F.median("close_rate").alias("median_close"),
            F.min("close_rate").alias("min_close"),
            F.max("close_rate").alias("max_close"),
            max_by("close_rate", "quote_date").alias("last_close"),
            sqrt(avg(col("log_return") ** 2)).alias("volatility"),
        )
    )


def _weekday_index(date_col: Column) -> Column:
    """Count weekdays in ``[REFERENCE_MONDAY, date_col)``; subtract two indexes to count a range."""
    days = datediff(date_col, lit(REFERENCE_MONDAY))
    return floor(days / 7) * 5 + least(pmod(days, 7), lit(5))


def find_weekday_gaps(closes: DataFrame) -> DataFrame:
    """Return the gaps between each ticker's consecutive quotes, with the missing weekday count."""
    intervals = closes.where(col("close_rate").isNotNull()).select(
        "ticker",
        col("quote_date").alias("last_quoted"),
        lead("quote_date").over(_ticker_date_window()).alias("next_quoted"),
    )
    n_missing = _weekday_index(col("next_quoted")) - _weekday_index(
        col("last_quoted") + 1
    )
    return intervals.withColumn("n_weekdays", n_missing.cast("int")).where(
        col("n_weekdays") > 0
    )


def find_stale_runs(closes: DataFrame, min_days: int = 2) -> DataFrame:
    """Return each ticker's maximal runs of consecutive quotes with an identical close."""
    has_changed = ~col("close_rate").eqNullSafe(
        lag("close_rate").over(_ticker_date_window())
    )
    runs = (
        closes.where(col("close_rate").isNotNull())
        .withColumn("has_moved", has_changed)
        .withColumn("run", count_if("has_moved").over(_ticker_date_window()))
        .groupBy("ticker", "run")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            count("*").alias("n_days"),
            F.min("close_rate").alias("close_rate"),
        )
    )
    return runs.where(col("n_days") >= min_days).drop("run")


def compute_fallback_deviation(rates: DataFrame) -> DataFrame:
    """Compute the fallback ticker's relative deviation from the primary, per currency and month."""
    role_rates = [
        F.max(when(col("origin") == role, col(RATE_COLUMN))).alias(role)
        for role in (PRIMARY, FALLBACK)
    ]
    daily = (
        rates.where(is_positive_finite(RATE_COLUMN))
        .groupBy("currency", "quote_date")
        .agg(*role_rates)
    )
    rel_diff = F.abs(col(PRIMARY) - col(FALLBACK)) / col(PRIMARY)
    by_month = daily.dropna().groupBy(
        "currency", trunc("quote_date", "month").alias("month")
    )
    return by_month.agg(
        count("*").alias("n_days"),
        avg(rel_diff).alias("mean_gap"),
        F.max(rel_diff).alias("max_gap"),
    )


def compute_despiked_means(closes: DataFrame) -> DataFrame:
    """Compute the mean close with and without spikes, and their ratio, per ticker and month."""
    raw_mean = avg("close_rate")
    despiked_mean = avg(when(~col("is_spike"), col("close_rate")))
    month = trunc("quote_date", "month").alias("month")
    by_month = flag_close_spikes(closes).groupBy("ticker", month)
    return by_month.agg(
        count("*").alias("n_days"),
        count_if("is_spike").alias("n_spikes"),
        raw_mean.alias("plain_mean"),
        despiked_mean.alias("despiked_mean"),
        try_divide(raw_mean, despiked_mean).alias("distortion"),
    )

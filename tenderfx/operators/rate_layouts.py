"""Reshaping of monthly rates between long (row per currency) and wide (column per currency) format."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from tenderfx.functions.names import named
from tenderfx.operators.sizes import collect_bounded

# The currencies under study, in wide-format column order. USD comes after them.
LOCAL_CURRENCIES = ("GHS", "KES", "NGN", "RWF", "UGX", "ZAR", "ZMW")
COLUMN_ORDER = (*LOCAL_CURRENCIES, "USD")


def order_currencies(currencies: Iterable[str]) -> list[str]:
    """Sort known currencies by ``COLUMN_ORDER``, followed by all others alphabetically."""
    rank = {currency: i for i, currency in enumerate(COLUMN_ORDER)}
    return sorted(
        currencies, key=lambda currency: (rank.get(currency, len(rank)), currency)
    )


def sort_rates(rates: DataFrame) -> DataFrame:
    """Order by currency, then month, with nulls last."""
    return rates.orderBy(asc_nulls_last("currency"), asc_nulls_last("month"))


def long_to_wide(
    rates: DataFrame, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per month and one column per currency, by default all those in ``rates``."""
    if currencies is None:
        currency_rows = collect_bounded(
            rates.select("currency").distinct(), "currencies"
        )
        currencies = order_currencies(currency for (currency,) in currency_rows)
    pivoted = rates.groupBy("month").pivot("currency", list(currencies))
    return pivoted.agg(F.max("rate_units_per_usd"))


def wide_to_long(wide_df: DataFrame, month_col: str = "month") -> DataFrame:
    """Unpivot to one row per month and currency, keeping null rates and uppercasing currencies."""
    rate_cols = [
        named(name).cast("double").alias(name.upper())
        for name in wide_df.drop(month_col).columns
    ]
    long_df = wide_df.unpivot(month_col, rate_cols, "currency", "rate_units_per_usd")
    return long_df.withColumnRenamed(month_col, "month")

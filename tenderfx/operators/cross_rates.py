"""Cross rates between any two currencies, triangulated through same-day USD rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by

from tenderfx.functions.numbers import is_positive_finite
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.quotes import TICKER_ROLES, get_latest_closes
from tenderfx.operators.rate_series import (
    BASE_CURRENCY,
    add_base_currency,
    map_closes_to_currencies,
)
from tenderfx.sources.storage import materialize

CURRENCY_PAIR_COLUMNS = ("base_currency", "dest_currency")


def build_usd_legs(quotes: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Build the finite, positive per-USD rates from which all cross rates are derived.

    Each currency uses one ticker throughout: the highest-priority role that has any quotes. USD is
    1.0 whenever another currency has a rate. The result is materialized because it is joined twice.
    """
    priority = array_position(lit(list(TICKER_ROLES)), col("origin"))
    mapped = map_closes_to_currencies(get_latest_closes(quotes), ticker_map)
    candidates = mapped.where((col("currency") != BASE_CURRENCY) & (priority > 0))
    ranked = candidates.withColumn(
        "best", F.min(priority).over(Window.partitionBy("currency"))
    )
    selected = ranked.where((priority == col("best")) & is_positive_finite(RATE_COLUMN))
    return materialize(add_base_currency(selected))


def _leg(legs: DataFrame, side: str) -> DataFrame:
    return legs.select(
        "quote_date",
        col("currency").alias(f"{side}_currency"),
        col(RATE_COLUMN).alias(f"{side}_leg"),
    )


def build_cross_rate_table(legs: DataFrame) -> DataFrame:
    """Build the full daily rate matrix, in units of ``dest_currency`` per ``base_currency``.

    Its size depends only on the number of mapped currencies and days. To look up specific pairs,
    use ``with_cross_rate``, which never builds the matrix.
    """
    pairs = _leg(legs, "base").join(_leg(legs, "dest"), "quote_date")
    return pairs.select(
        "quote_date",
        *CURRENCY_PAIR_COLUMNS,
        (col("dest_leg") / col("base_leg")).alias("rate"),
    )


def latest_cross_rates(legs: DataFrame) -> DataFrame:
    """Return each pair's latest date on which both currencies have a rate, and its cross rate."""
    by_pair = build_cross_rate_table(legs).groupBy(*CURRENCY_PAIR_COLUMNS)
    return by_pair.agg(
        F.max("quote_date").alias("quote_date"),
        max_by("rate", "quote_date").alias("rate"),
    )


def get_latest_common_dates(pairs: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the ``latest_date`` on which both currencies have a rate, for the given pairs only."""
    base_dates = lookup_join(
        pairs.select(*CURRENCY_PAIR_COLUMNS).distinct(),
        _leg(legs, "base"),
        CURRENCY_PAIR_COLUMNS[:1],
        "inner",
    )
    common_dates = lookup_join(
        base_dates, _leg(legs, "dest"), ["quote_date", "dest_currency"], "left_semi"
    )
    return common_dates.groupBy(*CURRENCY_PAIR_COLUMNS).agg(
        F.max("quote_date").alias("latest_date")
    )


def with_cross_rate(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Add the ``rate`` for each row's currency pair on its exact ``quote_date``; null if none."""
    for side in ("base", "dest"):
        df = lookup_join(df, _leg(legs, side), ["quote_date", f"{side}_currency"])
    with_rate = df.withColumn("rate", col("dest_leg") / col("base_leg"))
    return with_rate.drop("base_leg", "dest_leg")

"""Expressions for parsing numbers from dirty text and handling NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, regexp_replace

from tenderfx.functions.names import as_column

# Characters to strip from a number, and the pattern that the remaining text must match.
NON_NUMERIC = r"[^0-9eE+.-]"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates propagate NaN but skip nulls."""
    return nanvl(as_column(number), lit(None))


def finite(number: Column | str) -> Column:
    """Return the number if it is finite, otherwise null."""
    # Modulo infinity preserves finite values and turns infinite ones into NaN. Unlike a comparison,
    # it references its input once, so an expensive expression is not evaluated twice.
    return nan_to_null(as_column(number) % math.inf)


def is_positive_finite(number: Column | str) -> Column:
    """Return true for positive finite numbers. NaN fails because Spark orders it above infinity."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def clean_number(text: Column | str) -> Column:
    """Strip everything except digits, signs, decimal points and ``e``, then cast to double.

    Returns null on parse failure or overflow. The rule is simple and lossy: ``NGN 5,000`` becomes
    5000, but ``KES 1,000`` keeps its ``E`` and becomes null, and ``1.234,56`` becomes 1.23456.
    ``operators.amount_repair`` recovers such values.
    """
    stripped = regexp_replace(as_column(text), NON_NUMERIC, "")
    # Replacing invalid values with NaN is much cheaper than a cast exception for each bad row.
    castable = regexp_replace(stripped, rf"^(?!{DECIMAL_NUMBER}\z).*", "NaN")
    return finite(castable.cast("double"))

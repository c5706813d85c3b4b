"""Repair amounts that standard cleaning nulls or misparses, using each publisher's number format.

Most amounts are unambiguous: ``KES 1,000.50``, ``2.864.277,54``. They are used to infer each
publisher's decimal separator and typical magnitude in USD. Those statistics then resolve the
ambiguous cases: whether ``6,750`` means 6.75 or 6750, and which multiplier a unit suffix such as
``m`` stands for.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    log,
    log10,
    lower,
    percentile_approx,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tenderfx.functions.names import literal_map
from tenderfx.functions.numbers import finite
from tenderfx.functions.text import empty_to_null
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize

# Default multipliers of unit suffixes, as powers of 1000. A publisher's data can override them.
UNIT_EXPONENTS = {
    "k": 1,
    "thousand": 1,
    "m": 2,
    "mn": 2,
    "mio": 2,
    "million": 2,
    "millions": 2,
    "b": 3,
    "bn": 3,
    "billion": 3,
}
POWERS = range(4)

# Log-likelihood margin needed to override a default multiplier; equals 4 standard deviations.
OVERRIDE_LOG_LIKELIHOOD_THRESHOLD = 8.0

# Lower bound on the standard deviation of a publisher's log10 values.
MIN_LOG_SPREAD = 0.5

# An amount consists of a prefix, digits, an exponent, a range end, a unit suffix and trailing text.
# A period that ends a word, as in "Ksh.500", is not part of the number, and a currency code is not
# a unit suffix.
_NUMBER_PATTERN = r"((?<!\p{L})[.,]\d++|\d[\d.,]*+)"
_RANGE_SEPARATOR_PATTERN = r"\h*+\p{L}*?\h*+(?:-|–|to)\h*+"
_UNIT_PATTERN = r"\h*+(\p{L}*+)"
_AMOUNT_PATTERN = rf"(?i)^(\D*?){_NUMBER_PATTERN}(e[+-]?\d++)?(?:{_RANGE_SEPARATOR_PATTERN}{_NUMBER_PATTERN})?{_UNIT_PATTERN}\D*+\z"
_NO_UNIT_PATTERN = r"^(?!MIO)(?:[A-Z]{3})?\z"
_NEGATIVE_PREFIX_PATTERN = r"^\h*\([^)]*\z|^\h*[-−]|[-−]\z"
_GROUP_SEPARATOR_PATTERN = r"(?<=\d)[\h'’](?=\d{3}(?!\d))"
_AMBIGUOUS_SEPARATOR_PATTERN = r"^[1-9]\d{0,2}[.,]\d{3}\z"
_DECIMAL_POINT_PATTERN = r"^(?:\d*+|[1-9]\d{0,2}(?:,\d{2,3})++(?<=\d{3}))(?:\.\d*+)?\z"
_DECIMAL_COMMA_PATTERN = r"^(?:\d*+|[1-9]\d{0,2}(?:\.\d{3})++)(?:,\d*+)?\z"


def repair_amounts(tenders: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the original ``amount``, the ``repaired_amount``, its USD value and ``repair`` type.

    Expects parsed tenders joined to their rates, and passes the ``keep`` columns through. A range
    resolves to its midpoint, and an amount in parentheses is negative, as in accounting.
    """
    passthrough_cols = [*keep, "source_file", "tender_value_amount", "amount"]
    parts = materialize(
        _extract_amount_parts(tenders.select(*passthrough_cols, RATE_COLUMN))
    )
    publisher_stats = materialize(_compute_publisher_stats(parts))
    parsed = lookup_join(parts, publisher_stats, ["source_file"])
    parsed = parsed.withColumn("mark", coalesce("mark", _infer_decimal_separator()))
    parsed = parsed.withColumn("number", _parse_unsigned_number(col("mark")))
    with_exponents = lookup_join(
        parsed, _infer_unit_exponents(parsed), ["source_file", "unit"]
    )

    factor = col("sign") * F.pow(1000, coalesce("power", lit(0)))
    repaired = with_exponents.withColumn(
        "repaired_amount", finite(col("number") * factor)
    )
    return repaired.select(
        *passthrough_cols,
        "repaired_amount",
        try_divide("repaired_amount", RATE_COLUMN).alias("value_usd"),
        _classify_repair().alias("repair"),
    )


def _extract_amount_parts(tenders: DataFrame) -> DataFrame:
    """Split each amount into its parts. ``mark`` is the decimal separator, or null if ambiguous."""
    compact = regexp_replace("tender_value_amount", _GROUP_SEPARATOR_PATTERN, "")
    groups = split(
        regexp_replace("compact", _AMOUNT_PATTERN, "$2|$3|$4|$5|$1"), r"\|", 5
    )
    digits, exponent, range_end, unit, prefix = (col("groups")[i] for i in range(5))
    decimal_sep = (
        when(
            digits.rlike(_AMBIGUOUS_SEPARATOR_PATTERN) | digits.rlike(r"^\d++\z"), None
        )
        .when(digits.rlike(_DECIMAL_POINT_PATTERN), ".")
        .when(digits.rlike(_DECIMAL_COMMA_PATTERN), ",")
    )
    return (
        tenders.withColumn("compact", compact)
        .withColumn("groups", when(col("compact").rlike(_AMOUNT_PATTERN), groups))
        .select(
            *tenders.columns,
            when(prefix.rlike(_NEGATIVE_PREFIX_PATTERN), -1).otherwise(1).alias("sign"),
            digits.alias("digits"),
            exponent.alias("exponent"),
            empty_to_null(range_end).alias("range_end"),
            when(~unit.rlike(_NO_UNIT_PATTERN), lower(unit)).alias("unit"),
            decimal_sep.alias("mark"),
        )
    )


def _parse_unsigned_number(decimal_sep: Column) -> Column:
    """Parse the unsigned number, or the range midpoint, using the given decimal separator."""

    def parse_digits(col_name: str) -> Column:
        without_commas = translate(col_name, ",", "")
        normalized = when(decimal_sep == ",", translate(col_name, ",.", ".")).otherwise(
            without_commas
        )
        return concat(normalized, "exponent").try_cast("double")

    midpoint = (parse_digits("digits") + parse_digits("range_end")) / 2
    return when(col("range_end").isNull(), parse_digits("digits")).otherwise(midpoint)


def _size(amount: Column) -> Column:
    """Return log10 of the USD value; null if the rate is missing or the value is not positive."""
    return finite(log10(try_divide(amount, RATE_COLUMN)))


def _compute_publisher_stats(parts: DataFrame) -> DataFrame:
    """Compute each publisher's decimal-comma log odds and median and spread of log10 USD values."""
    is_unambiguous = col("unit").isNull() & ~col("digits").rlike(
        _AMBIGUOUS_SEPARATOR_PATTERN
    )
    quartiles = percentile_approx("size", [0.25, 0.5, 0.75], 1000)
    n_commas, n_points = (count_if(col("mark") == sep) for sep in ",.")
    magnitudes = parts.withColumn(
        "size", when(is_unambiguous, _size(_parse_unsigned_number(col("mark"))))
    )
    return magnitudes.groupBy("source_file").agg(
        log((n_commas + 1) / (n_points + 1)).alias("comma_odds"),
        quartiles[1].alias("usual_size"),
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        greatest((quartiles[2] - quartiles[0]) / 1.349, lit(MIN_LOG_SPREAD)).alias(
            "spread"
        ),
    )


def _log_likelihood(amount: Column) -> Column:
    """Return an amount's log likelihood under its publisher's distribution, or 0 if unknown."""
    z_score = (_size(amount) - col("usual_size")) / col("spread")
    return coalesce(-(z_score**2) / 2, lit(0.0))


def _infer_decimal_separator() -> Column:
    log_ratio = _log_likelihood(_parse_unsigned_number(lit(","))) - _log_likelihood(
        _parse_unsigned_number(lit("."))
    )
    prefers_comma = col("digits").rlike(_AMBIGUOUS_SEPARATOR_PATTERN) & (
        col("comma_odds") + log_ratio > 0
    )
    return when(prefers_comma, ",").otherwise(".")


def _infer_unit_exponents(parsed: DataFrame) -> DataFrame:
    """Infer the most likely ``power`` of 1000 for each publisher and unit suffix."""
    known_power = literal_map(UNIT_EXPONENTS)[col("unit")]
    # Suffixes like "m" are only used for large values. For a known suffix, scale the prior by the
    # row count so that many mild outliers cannot override it: each value has to be implausible.
    prior_weight = when(known_power.isNull(), 1).otherwise(
        count(_size(col("number"))) + 2
    )

    def score_power(power: int) -> Column:
        is_default = coalesce(known_power, lit(0)) == power
        log_prior = when(
            is_default, OVERRIDE_LOG_LIKELIHOOD_THRESHOLD * prior_weight
        ).otherwise(0.0)
        score = F.sum(_log_likelihood(col("number") * 1000**power)) + log_prior
        return struct(score.alias("score"), lit(power).alias("power"))

    by_unit = parsed.where(col("unit").isNotNull()).groupBy("source_file", "unit")
    return by_unit.agg(greatest(*map(score_power, POWERS))["power"].alias("power"))


def _classify_repair() -> Column:
    return (
        when(empty_to_null("tender_value_amount").isNull(), "missing")
        .when(col("repaired_amount").isNull(), "unreadable")
        .when(col("repaired_amount") == col("amount"), "none")
        .when(col("range_end").isNotNull(), "range")
        .when(col("power") > 0, "unit")
        .when(col("repaired_amount") == -col("amount"), "sign")
        .when(col("mark") == ",", "separators")
        .otherwise("surrounding_text")
    )

"""Convert local-currency amounts to US dollars.

Rates are units of local currency per USD, so conversion divides. Currencies are matched exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from tenderfx.functions.dates import utc_day
from tenderfx.functions.numbers import is_positive_finite, nan_to_null
from tenderfx.operators.cleaning import parse_tenders, with_source
from tenderfx.operators.filters import filter_without_pushdown
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.months import month_index
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.sources.storage import materialize

RATE_COLUMN = "rate_units_per_usd"
EXCLUSION_STATUSES = ("no_date", "no_currency", "no_amount", "no_rate")


def usd_value(rate_col: str = RATE_COLUMN) -> Column:
    """Divide ``amount`` by the rate, unrounded; null if either is null or the rate is zero."""
    return try_divide("amount", rate_col)


def has_usable_rate() -> Column:
    """Return true unless the rate is null, NaN or zero."""
    return coalesce(nan_to_null(RATE_COLUMN), lit(0.0)) != 0


def join_monthly_rates(
    tenders: DataFrame, rates: DataFrame, into: str = RATE_COLUMN
) -> DataFrame:
    """Add the rate for each row's ``currency`` and ``month``; null if it is missing or NaN.

    ``rates`` must have one row per currency and month.
    """
    lookup = rates.select("currency", "month", nan_to_null(RATE_COLUMN).alias(into))
    return lookup_join(tenders, lookup, ["currency", "month"])


def convert_to_usd(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the monthly rate, ``value_usd`` and a ``status`` naming the first missing input."""
    status = (
        when(col("month").isNull(), "no_date")
        .when(col("currency").isNull(), "no_currency")
        .when(col("amount").isNull(), "no_amount")
        .when(~has_usable_rate(), "no_rate")
        .otherwise("converted")
    )
    conversion_cols = {"value_usd": usd_value(), "status": status}
    return join_monthly_rates(parsed, rates).withColumns(conversion_cols)


def parse_and_convert_tenders(
    tenders: DataFrame, legend: DataFrame, rates: DataFrame
) -> DataFrame:
    """Parse raw tenders, convert them to USD and add their country. No rows are dropped."""
    return with_source(convert_to_usd(parse_tenders(tenders), rates), legend)


def select_and_convert(
    tenders: DataFrame,
    legend: DataFrame,
    rates: DataFrame,
    selection: Selection = FURNITURE,
) -> DataFrame:
    """Return the tenders that match the keywords and have a USD value within the bounds.

    Supports batch and streaming DataFrames, and needs no shuffle as long as the lookups are small.
    """
    matching = tenders.where(selection.matches())
    return filter_without_pushdown(
        parse_and_convert_tenders(matching, legend, rates), selection.in_bounds()
    )


def compute_funnel_counts(
    converted: DataFrame, selection: Selection = FURNITURE
) -> DataFrame:
    """Count, per source, the matching tenders dropped or kept at each stage of the analysis."""
    outcome = (
        when(col("status") != "converted", col("status"))
        .when(col("value_usd") <= selection.min_usd, "too_low")
        .when(col("value_usd") >= selection.max_usd, "too_high")
        .otherwise("kept")
    )
    outcomes = converted.select(
        "source", when(selection.matches(), outcome).alias("outcome")
    )
    outcome_names = (*EXCLUSION_STATUSES, "too_low", "too_high", "kept")
    return outcomes.groupBy("source").agg(
        count("*").alias("n_rows"),
        count("outcome").alias("n_matching"),
        *[
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in outcome_names
        ],
    )


def convert_at_last_close(
    parsed: DataFrame, daily_rates: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Convert at the latest daily rate on or up to ``max_age_days`` before the UTC release date.

    This as-of join is implemented as an equi-join: each rate is forward-filled over the few days it
    is valid for, so the tenders are neither sorted nor matched against multiple candidates.
    """
    next_quote_date = lead("quote_date").over(
        Window.partitionBy("currency").orderBy("quote_date")
    )
    last_age = least(datediff(next_quote_date, "quote_date") - 1, lit(max_age_days))
    filled_rates = daily_rates.withColumn("last_age", last_age).withColumn(
        "age", explode(sequence(lit(0), "last_age"))
    )
    effective_date = date_add("quote_date", col("age")).alias("release_day")
    lookup = filled_rates.select("currency", effective_date, "quote_date", RATE_COLUMN)
    with_release_day = parsed.withColumn("release_day", utc_day("released_at"))
    joined = lookup_join(with_release_day, lookup, ["currency", "release_day"])
    return joined.withColumn("value_usd", usd_value())


def interpolate_rate_gaps(rates: DataFrame) -> DataFrame:
    """Interpolate ``estimated_rate``, linearly in days, for months between two usable rates."""
    currency_window = Window.partitionBy("currency").orderBy("month")
    intervals = rates.where(is_positive_finite(RATE_COLUMN)).select(
        "currency",
        col("month").alias("start"),
        lead("month").over(currency_window).alias("end"),
        col(RATE_COLUMN).alias("start_rate"),
        (lead(RATE_COLUMN).over(currency_window) - col(RATE_COLUMN)).alias("change"),
    )
    offsets = sequence(lit(0), month_index("end") - month_index("start"))
    elapsed_fraction = datediff("month", "start") / datediff("end", "start")
    estimates = (
        intervals.withColumn("offset", explode(offsets))
        .withColumn("month", add_months(trunc("start", "month"), col("offset")))
        .where((col("month") > col("start")) & (col("month") < col("end")))
        .withColumn(
            "estimated_rate", col("start_rate") + col("change") * elapsed_fraction
        )
    )
    # Materialize because the optimizer's size estimate does not account for the exploded rows.
    return materialize(estimates.select("currency", "month", "estimated_rate"))


def convert_with_interpolated_rates(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the tenders that lack only a monthly rate, converted at an interpolated rate."""
    estimates = interpolate_rate_gaps(rates)
    joined = lookup_join(
        convert_to_usd(parsed, rates), estimates, ["currency", "month"]
    )
    is_recovered = (col("status") == "no_rate") & col("estimated_rate").isNotNull()
    return filter_without_pushdown(joined, is_recovered).withColumn(
        "value_usd", usd_value("estimated_rate")
    )


def compare_means_across_rates(
    parsed: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    selection: Selection = FURNITURE,
) -> DataFrame:
    """Compare each source's selected tenders and mean value under two rate tables, in one scan."""
    converted = parsed.where(selection.matches())
    for name, rates in (("before", old_rates), ("after", new_rates)):
        converted = join_monthly_rates(converted, rates, into=name).withColumn(
            name, usd_value(name)
        )
        converted = converted.withColumn(
            name, when(selection.in_bounds(name), col(name))
        )
    was_selected = col("before").isNotNull()
    is_selected = col("after").isNotNull()
    comparison = converted.groupBy("source").agg(
        count("before").alias("n_before"),
        count("after").alias("n_after"),
        count_if(is_selected & ~was_selected).alias("n_entered"),
        count_if(was_selected & ~is_selected).alias("n_left"),
        avg("before").alias("mean_before"),
        avg("after").alias("mean_after"),
    )
    return comparison.where(col("n_before") + col("n_after") > 0)

"""Apply all data repairs together to measure how much data strict parsing loses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, when

from tenderfx.functions.dates import utc_month
from tenderfx.operators.amount_repair import repair_amounts
from tenderfx.operators.cleaning import CURRENCY_COLUMNS, currency_code
from tenderfx.operators.conversion import (
    RATE_COLUMN,
    convert_to_usd,
    interpolate_rate_gaps,
    join_monthly_rates,
)
from tenderfx.operators.date_repair import repair_release_timestamps
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.selection import FURNITURE, Selection


def normalized_currency() -> Column:
    """Return the first non-blank currency code, trimmed and uppercased."""
    return coalesce(*map(currency_code, CURRENCY_COLUMNS))


def repair_currencies(parsed_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return the tenders whose currency changes on normalization, converted with the normalized code.

    The original value is preserved in ``written_currency``.
    """
    repairable_df = parsed_df.where(col("currency") != normalized_currency())
    currency_exprs = {
        "written_currency": col("currency"),
        "currency": normalized_currency(),
    }
    return convert_to_usd(repairable_df.withColumns(currency_exprs), rates_df)


def repair_values(
    parsed_df: DataFrame, rates_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute ``value_usd`` with lenient dates, repaired currencies and amounts, and interpolated rates."""
    keyed_df = repair_release_timestamps(parsed_df).withColumns(
        {"month": utc_month("released_at"), "currency": normalized_currency()}
    )
    with_stored_df = join_monthly_rates(keyed_df, rates_df, into="stored_rate")
    with_rates_df = lookup_join(
        with_stored_df, interpolate_rate_gaps(rates_df), ["currency", "month"]
    )
    return repair_amounts(
        with_rates_df.withColumn(
            RATE_COLUMN, coalesce("estimated_rate", "stored_rate")
        ),
        passthrough_columns,
    )


def compare_with_repairs(
    converted_df: DataFrame, rates_df: DataFrame, selection: Selection = FURNITURE
) -> DataFrame:
    """Compare the count and mean value of the selected tenders per source, before and after repairs.

    Repairs run before filtering because each publisher's conventions are inferred from all tenders.
    """
    flagged_df = converted_df.withColumns(
        {"is_match": selection.matches(), "strict_usd": col("value_usd")}
    )
    matching_df = repair_values(
        flagged_df, rates_df, ["source", "is_match", "strict_usd"]
    ).where("is_match")
    strict_value, repaired_value = (
        when(selection.in_bounds(name), col(name))
        for name in ("strict_usd", "value_usd")
    )
    return matching_df.groupBy("source").agg(
        count("*").alias("n_matching"),
        count(strict_value).alias("n_strict"),
        avg(strict_value).alias("mean_strict_usd"),
        count(repaired_value).alias("n_repaired"),
        avg(repaired_value).alias("mean_repaired_usd"),
    )

"""Parse the raw string columns of unioned exports into typed tenders with country and currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, trim, upper

from tenderfx.functions.dates import (
    more_than_hours_apart,
    parse_timestamp_utc,
    standardize_separators,
    utc_month,
)
from tenderfx.functions.numbers import clean_number
from tenderfx.functions.text import empty_to_null
from tenderfx.operators.columns import cast_to_number, require_columns
from tenderfx.operators.joins import recode

# Source columns for a tender's currency, in order of precedence.
CURRENCY_COLUMNS = (
    "tender_value_currency",
    "tender_minvalue_currency",
    "planning_budget_amount_currency",
)

# Columns that are no longer needed once the currency is filled.
OPTIONAL_COLUMNS = (*CURRENCY_COLUMNS[1:], "tender_numberoftenderers")

# A release that is loaded more than 30 days after it was published counts as late.
LATE_ARRIVAL_THRESHOLD_HOURS = 720


def with_source(tenders: DataFrame, legend: DataFrame) -> DataFrame:
    """Add ``source``: the file's country from the legend, falling back to the file name."""
    return recode(tenders, legend, key="source_file", value="country", into="source")


def coalesced_currency() -> Column:
    """Return the first non-null currency. Empty strings count as values, and nothing is trimmed."""
    return coalesce(*CURRENCY_COLUMNS)


def currency_code(name: str) -> Column:
    """Trim and uppercase a currency column, returning null if the result is empty."""
    return empty_to_null(upper(trim(name)))


def parse_tenderer_count() -> Column:
    """Parse the number of bids using the same rules as amounts."""
    return clean_number("tender_numberoftenderers")


def is_late() -> Column:
    """Return true if a parsed tender's load delay exceeds the late-arrival threshold."""
    return more_than_hours_apart(
        "released_at", "loaded_at", LATE_ARRIVAL_THRESHOLD_HOURS
    )


def normalize_release_dates(tenders: DataFrame) -> DataFrame:
    """Normalize separators in dates such as ``2021/03/01 10.30.00`` for downstream parsing."""
    return tenders.withColumn("release_date", standardize_separators("release_date"))


def parse_tenders(tenders: DataFrame) -> DataFrame:
    """Add ``released_at``, its UTC ``month``, ``currency`` and, if available, ``amount``.

    Raises ``ValueError`` if the date column or any currency column is missing.
    """
    require_columns(tenders, ["release_date", *CURRENCY_COLUMNS])
    parsed_cols = {
        "released_at": parse_timestamp_utc("release_date"),
        "currency": coalesced_currency(),
    }
    if "tender_value_amount" in tenders.columns:
        parsed_cols["amount"] = clean_number(col("tender_value_amount").cast("string"))
    return tenders.withColumns(parsed_cols).withColumn(
        "month", utc_month("released_at")
    )


def clean_tenders(tenders: DataFrame, legend: DataFrame) -> DataFrame:
    """Build the cleaned table, replacing raw columns with parsed values and the country.

    Casts ``x_link`` to a number, drops ``OPTIONAL_COLUMNS`` and passes all other columns through.
    """
    cleaned = cast_to_number(with_source(parse_tenders(tenders), legend), ["x_link"])
    raw_cols = ("release_date", "tender_value_amount", "tender_value_currency")
    return cleaned.drop(*raw_cols, *OPTIONAL_COLUMNS)


def count_currency_fills(tenders: DataFrame) -> DataFrame:
    """Count each publisher's null currencies before and after the fill, and fills per fallback."""
    no_value, no_minimum, no_budget = (col(name).isNull() for name in CURRENCY_COLUMNS)
    return tenders.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count_if(no_value).alias("n_missing_before"),
        count_if(no_value & ~no_minimum).alias("n_from_minvalue"),
        count_if(no_value & no_minimum & ~no_budget).alias("n_from_budget"),
        count_if(no_value & no_minimum & no_budget).alias("n_missing_after"),
    )


def count_per_source(tenders: DataFrame, legend: DataFrame) -> DataFrame:
    """Count rows per country, pre-aggregating by file so that only the totals are joined."""
    file_counts = tenders.groupBy("source_file").count()
    return (
        with_source(file_counts, legend)
        .groupBy("source")
        .agg(F.sum("count").alias("n_tenders"))
    )

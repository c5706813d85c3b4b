"""Per-publisher data quality profiles of the combined tenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    struct,
    substring,
    when,
    year,
)

from tenderfx.functions.names import named
from tenderfx.functions.numbers import clean_number
from tenderfx.functions.text import empty_to_null
from tenderfx.operators.cleaning import (
    CURRENCY_COLUMNS,
    currency_code,
    coalesced_currency,
    is_late,
)

# 2^14 registers give a standard error of 0.8% in sketches of at most 16 KB.
HLL_PRECISION = 14


def profile_columns(tenders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, empty and non-empty counts and the max length per publisher and text column.

    All columns are profiled in a single aggregation, and only the results are unpivoted.
    """

    def profile_column(name: str) -> Column:
        text = named(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(text.isNull()).alias("n_null"),
            count_if(text == "").alias("n_empty"),
            count_if(text != "").alias("n_filled"),
            F.max(length(text)).alias("max_length"),
        )

    totals = tenders.groupBy("source_file").agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return totals.select("source_file", inline("profiles"))


def profile_amounts(tenders: DataFrame) -> DataFrame:
    """Summarize ``clean_number`` results per publisher and amount pattern, such as ``A 9,9.9``."""
    raw_amount = col("tender_value_amount")
    pattern = regexp_replace(
        regexp_replace(raw_amount, "[0-9]+", "9"), "[A-Za-z]+", "A"
    )
    amounts = tenders.where(raw_amount.isNotNull()).select(
        "source_file", pattern.alias("shape"), clean_number(raw_amount).alias("amount")
    )
    return amounts.groupBy("source_file", "shape").agg(
        count("*").alias("n_rows"),
        count_if(col("amount").isNull()).alias("n_unreadable"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def profile_release_dates(parsed: DataFrame) -> DataFrame:
    """Count dates that are missing, unparseable, in another UTC month, future or late, per publisher."""
    is_missing = empty_to_null("release_date").isNull()
    raw_month = when(col("month").isNotNull(), substring("release_date", 1, 7))
    return parsed.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count_if(is_missing).alias("n_missing"),
        count_if(~is_missing & col("released_at").isNull()).alias("n_unreadable"),
        count_if(raw_month.try_cast("date") != col("month")).alias("n_month_shifted"),
        count_if(col("released_at") > col("loaded_at")).alias("n_future"),
        count_if(is_late()).alias("n_late"),
    )


def find_currency_conflicts(tenders: DataFrame) -> DataFrame:
    """Return the tenders whose currency columns differ, in normalized code or only in ``spelling``."""
    currency = coalesced_currency()
    conflicting = coalesce(
        *[when(col(name) != currency, col(name)) for name in CURRENCY_COLUMNS]
    )
    codes = [currency_code(name) for name in CURRENCY_COLUMNS]
    conflict_type = when(least(*codes) != greatest(*codes), "different").otherwise(
        "spelling"
    )
    return tenders.where(conflicting.isNotNull()).select(
        "row_id",
        "source_file",
        currency.alias("currency"),
        conflicting.alias("other_currency"),
        conflict_type.alias("kind"),
    )


def estimate_distinct_ids(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct process and buyer counts per source, for each year and for ``all`` years.

    The yearly HyperLogLog sketches are merged for the total, so the tenders are scanned once.
    """
    id_cols = {"approx_processes": "ocid", "approx_buyers": "buyer_id"}
    yearly = cleaned.groupBy("source", year("month").alias("year")).agg(
        count("month").alias("n_rows"),
        *[
            hll_sketch_agg(empty_to_null(column), HLL_PRECISION).alias(name)
            for name, column in id_cols.items()
        ],
    )
    periods = array(format_string("%04d", "year"), lit("all"))
    exploded = yearly.where(col("n_rows") > 0).withColumn("period", explode(periods))
    return exploded.groupBy("source", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols],
    )

"""Aggregate USD-converted tenders by time period, category and procurement method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    lower,
    trim,
    when,
    year,
)

from tenderfx.functions.numbers import is_positive_finite
from tenderfx.functions.text import fill_unknown
from tenderfx.operators.cleaning import parse_tenderer_count
from tenderfx.operators.conversion import RATE_COLUMN, usd_value
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.months import fill_month_gaps, month_index
from tenderfx.operators.order_statistics import (
    compute_order_statistics,
    quantile_position,
)
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.sources.storage import materialize


def compute_monthly_spend(
    converted_df: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Compute the tender count, total and trailing mean value per source and month, filling gaps."""
    monthly_df = converted_df.groupBy("source", "month").agg(
        count("*").alias("n_tenders"), F.sum("value_usd").alias("total_usd")
    )
    month_window = Window.partitionBy("source").orderBy(month_index("month"))
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    trailing_mean = F.sum("total_usd").over(trailing_window) / F.sum("n_tenders").over(
        trailing_window
    )
    series_df = fill_month_gaps(monthly_df, ["source"]).withColumn(
        "trailing_mean_usd", trailing_mean
    )
    return series_df.fillna(0, subset=["n_tenders", "total_usd"])


def rollup_by_category(
    converted_df: DataFrame, selection: Selection = FURNITURE
) -> DataFrame:
    """Roll up value by source, year and category, including the matching tenders' share of value.

    ``level`` is the number of rolled-up dimensions. The rollup runs on pre-aggregated totals to
    avoid replicating every tender once per level.
    """
    aggregated_df = converted_df.groupBy(
        "source",
        year("month").alias("year"),
        fill_unknown("tender_mainprocurementcategory").alias("category"),
    ).agg(
        count("*").alias("n_tenders"),
        F.sum("value_usd").alias("total_usd"),
        F.sum(when(selection.matches(), col("value_usd")).otherwise(0)).alias(
            "matching_usd"
        ),
    )
    rollup_df = aggregated_df.rollup("source", "year", "category").agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("n_tenders").alias("n_tenders"),
        F.sum("total_usd").alias("total_usd"),
        (F.sum("total_usd") / F.sum("n_tenders")).alias("mean_value_usd"),
        (F.sum("matching_usd") / F.sum("total_usd")).alias("matching_share"),
    )
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def compute_constant_currency_spend(
    converted_df: DataFrame, rates_df: DataFrame, base_year: int = 2020
) -> DataFrame:
    """Compute the yearly value per source, both as converted and at the base year's mean rates."""
    base_year_df = rates_df.where(
        (year("month") == base_year) & is_positive_finite(RATE_COLUMN)
    )
    base_rates_df = base_year_df.groupBy("currency").agg(
        avg(RATE_COLUMN).alias("base_rate")
    )
    joined_df = lookup_join(converted_df, base_rates_df, ["currency"], "inner")
    return joined_df.groupBy("source", year("month").alias("year")).agg(
        count("*").alias("n_tenders"),
        F.sum("value_usd").alias("total_usd"),
        F.sum(usd_value("base_rate")).alias("constant_usd"),
    )


def compute_competition_stats(converted_df: DataFrame) -> DataFrame:
    """Compute bids per tender and the exact median value for each source and procurement method."""
    group_keys = ["source", "method"]
    bids_df = converted_df.select(
        "source",
        fill_unknown(lower(trim("tender_procurementmethod"))).alias("method"),
        parse_tenderer_count().alias("n_tenderers"),
        when(col("value_usd") > 0, col("value_usd")).alias("value_usd"),
    )
    with_bids_df = materialize(bids_df).where(col("n_tenderers") >= 1)
    counts_df = with_bids_df.groupBy(*group_keys).agg(
        count("*").alias("n_tenders"),
        avg("n_tenderers").alias("mean_tenderers"),
        (count_if(col("n_tenderers") == 1) / count("*")).alias("single_bid_share"),
    )
    medians_df = compute_order_statistics(
        with_bids_df,
        "value_usd",
        group_keys,
        {"median_value_usd": quantile_position(0.5)},
    )
    return counts_df.join(
        medians_df.select(*group_keys, "median_value_usd"), group_keys, "left"
    )

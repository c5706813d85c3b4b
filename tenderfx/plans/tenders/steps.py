"""Individual cleaning, filtering and conversion steps, each applied to all tenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderfx.functions import dates
from tenderfx.operators import cleaning, columns, conversion
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.filters import filter_without_pushdown
from tenderfx.operators.selection import FURNITURE
from tenderfx.operators.stacking import NUMERIC_COLUMNS
from tenderfx.plans.inputs import Inputs


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each release's identifier columns to string, regardless of their stored type."""
    ids_df = Inputs(spark, data_dir).tenders.select(
        "row_id", "source_file", "release_id"
    )
    return columns.cast_to_string(ids_df, ids_df.columns)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast export columns to the target schema: numeric link and amount, strings otherwise."""
    exports_df = Inputs(spark, data_dir).tenders.drop("loaded_at")
    return columns.conform_types(exports_df, NUMERIC_COLUMNS, keep=["row_id"])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that the analysis no longer needs after cleaning."""
    return Inputs(spark, data_dir).tenders.drop("loaded_at", *cleaning.OPTIONAL_COLUMNS)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw tender currency column to match the rate tables."""
    tenders_df = Inputs(spark, data_dir).tenders.select(
        "row_id", "tender_value_currency"
    )
    return columns.rename_column(tenders_df, "tender_value_currency", "currency")


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each tender."""
    return (
        Inputs(spark, data_dir)
        .parsed()
        .select("row_id", "tender_value_amount", "amount")
    )


def normalize_utc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the UTC offset of each release date to four digits."""
    normalized_date = dates.normalize_utc_offset("release_date").alias("release_date")
    return Inputs(spark, data_dir).tenders.select("row_id", normalized_date)


def parse_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw release date and parsed timestamp of each tender."""
    return (
        Inputs(spark, data_dir).parsed().select("row_id", "release_date", "released_at")
    )


def floor_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC month used to look up each tender's rate."""
    return Inputs(spark, data_dir).parsed().select("row_id", "month")


def recode_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tender's source file to its country, if known."""
    return Inputs(spark, data_dir).cleaned().select("row_id", "source_file", "source")


def coalesce_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tender's currency, filling nulls from the minimum value or budget currency."""
    return Inputs(spark, data_dir).parsed().select("row_id", "currency")


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing currencies across all publishers before and after coalescing."""
    file_counts_df = cleaning.count_currency_fills(Inputs(spark, data_dir).tenders)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_missing_before", "n_missing_after")
    ]
    return file_counts_df.agg(*sum_exprs).fillna(0)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of tenders that match the furniture keywords."""
    furniture_df = Inputs(spark, data_dir).tenders.where(FURNITURE.matches())
    return furniture_df.select("row_id", *FURNITURE.columns)


def join_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tenders to the stored rates on currency and month."""
    inputs = Inputs(spark, data_dir)
    with_rate_df = conversion.join_monthly_rates(inputs.parsed(), inputs.rates)
    return with_rate_df.select("row_id", "currency", "month", RATE_COLUMN)


def convert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tender's amount, rate and USD value (amount divided by rate)."""
    return (
        Inputs(spark, data_dir)
        .converted()
        .select("row_id", "amount", RATE_COLUMN, "value_usd")
    )


def value_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders of any topic whose value is strictly within the analysis bounds."""
    in_bounds_df = filter_without_pushdown(
        Inputs(spark, data_dir).valued(), FURNITURE.in_bounds()
    )
    return in_bounds_df.select("row_id", "source", "value_usd")

"""Individual pipeline steps for building rate tables and resolving rate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tenderfx.functions import dates
from tenderfx.jobs.rates import rates_from_downloads
from tenderfx.operators import (
    cross_rates,
    months,
    rate_layouts,
    rate_requests,
    rate_series,
)
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.quotes import PRIMARY
from tenderfx.operators.selection import FURNITURE
from tenderfx.plans.inputs import Inputs
from tenderfx.sources import rate_files
from tenderfx.sources.storage import create_scratch_dir


def _load_mapped_closes(inputs: Inputs) -> DataFrame:
    return rate_series.map_closes_to_currencies(
        inputs.study_closes(), inputs.ticker_map
    )


def missing_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required currencies whose primary ticker has no quotes in the study period."""
    inputs = Inputs(spark, data_dir)
    return rate_series.find_missing_currencies(
        _load_mapped_closes(inputs), inputs.ticker_map
    )


def select_fallback_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select fallback closes for currencies with no primary quotes."""
    inputs = Inputs(spark, data_dir)
    fallback_df = rate_series.select_fallback_series(
        _load_mapped_closes(inputs), inputs.ticker_map
    )
    return fallback_df.select("quote_date", "currency", RATE_COLUMN)


def merge_fallback_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the primary series with the required fallbacks, aligned to the primary calendar."""
    inputs = Inputs(spark, data_dir)
    return rate_series.build_daily_rates(
        inputs.study_closes(), inputs.ticker_map, include_usd=False
    )


def add_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a USD rate of 1.0 to the primary series for each quote date."""
    primary_df = _load_mapped_closes(Inputs(spark, data_dir)).where(
        col("origin") == PRIMARY
    )
    return rate_series.add_base_currency(primary_df)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close per local currency for each month that has quotes."""
    return rate_series.compute_monthly_average(merge_fallback_series(spark, data_dir))


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means with a null-rate row added for each month without quotes."""
    return months.fill_month_gaps(monthly_average(spark, data_dir), ["currency"])


def sort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the newly computed monthly rates by currency and month."""
    return rate_layouts.sort_rates(Inputs(spark, data_dir).fresh_rates())


def rates_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the newly computed monthly rates to one column per currency that has rates."""
    return rate_layouts.long_to_wide(Inputs(spark, data_dir).fresh_rates())


def rates_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide rate table back to long format, preserving nulls."""
    return rate_layouts.wide_to_long(rates_long_to_wide(spark, data_dir))


def order_currency_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly means for all mapped currencies, with known currencies first in fixed order."""
    return rate_layouts.long_to_wide(
        rate_series.compute_monthly_average(Inputs(spark, data_dir).legs())
    )


def write_rates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide-format rate file from the quote log and read it back."""
    path = f"{create_scratch_dir(spark, 'rates')}/rates_wide"
    rate_files.write_wide_rates(Inputs(spark, data_dir).fresh_rates(), path)
    return rate_files.read_wide_rates(spark, path)


def write_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-format rate file for local currencies from the quote log and read it back."""
    path = f"{create_scratch_dir(spark, 'rates')}/rates_long"
    rate_files.write_long_rates(fill_month_gaps(spark, data_dir), path)
    return rate_files.to_long_file_schema(rate_files.read_long_rates(spark, path))


def scan_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rates from the downloads and read the long-format output as the analysis does."""
    inputs = Inputs(spark, data_dir)
    prefix = f"{create_scratch_dir(spark, 'rates')}/rates"
    rates_from_downloads(inputs.downloads, inputs.ticker_map, prefix, include_usd=False)
    return rate_files.read_long_rates(spark, f"{prefix}_long")


def complete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the currency and month of each furniture tender that has both."""
    return rate_requests.select_rate_keys(
        Inputs(spark, data_dir).parsed().where(FURNITURE.matches())
    )


def distinct_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the currency-month pairs of the furniture tenders."""
    return complete_keys(spark, data_dir).distinct()


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the furniture tenders' currency-month pairs before and after deduplication."""
    furniture_df = Inputs(spark, data_dir).parsed().where(FURNITURE.matches())
    return rate_requests.count_requests(
        rate_requests.aggregate_required_rates(furniture_df)
    )


def _round_trip_requests(rate_keys_df: DataFrame) -> DataFrame:
    path = f"{create_scratch_dir(rate_keys_df.sparkSession, 'requests')}/requests"
    rate_files.write_requests(rate_keys_df, path)
    return rate_files.read_requests(rate_keys_df.sparkSession, path)


def write_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request file for all tenders and read it back."""
    return _round_trip_requests(
        rate_requests.aggregate_required_rates(Inputs(spark, data_dir).parsed())
    )


def scan_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the base currencies and months of dated user requests through a request file."""
    month = trunc(dates.parse_date_key("request_date"), "month")
    requests_df = Inputs(spark, data_dir).table("rate_requests")
    keyed_df = requests_df.withColumns(
        {"currency": col("base_currency"), "month": month}
    )
    return _round_trip_requests(rate_requests.select_rate_keys(keyed_df).distinct())


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each request."""
    requests_df = (
        Inputs(spark, data_dir)
        .table("rate_requests")
        .select("request_id", "request_date")
    )
    return requests_df.withColumn("request_day", dates.parse_date_key("request_date"))


def cross_rate_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the EUR rate for each tender's currency on its exact UTC release date."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs.parsed().select(
        "row_id",
        col("currency").alias("base_currency"),
        lit("EUR").alias("dest_currency"),
        dates.utc_day("released_at").alias("quote_date"),
    )
    return cross_rates.with_cross_rate(requests_df, inputs.legs()).select(
        *requests_df.columns, "rate"
    )


def resolve_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the EUR rate for each currency-month pair required by any tender."""
    inputs = Inputs(spark, data_dir)
    rate_keys_df = rate_requests.aggregate_required_rates(inputs.parsed()).select(
        *rate_requests.RATE_KEY
    )
    return rate_requests.with_month_start_rate(rate_keys_df, inputs.legs())


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate per USD for each currency."""
    latest_df = cross_rates.latest_cross_rates(Inputs(spark, data_dir).legs())
    return latest_df.where(col("base_currency") == rate_series.BASE_CURRENCY)

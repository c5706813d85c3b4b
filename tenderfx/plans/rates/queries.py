"""Queries for daily, monthly and cross rates, and for tender and user rate requests."""

from pyspark.sql import DataFrame, SparkSession

from tenderfx.jobs.rate_requests import (
    enrich_request_file,
    answer_requests,
    export_requests,
)
from tenderfx.jobs.rates import RateHistory, rates_from_downloads, rates_from_quotes
from tenderfx.operators import cross_rates
from tenderfx.operators.rate_layouts import LOCAL_CURRENCIES, long_to_wide, wide_to_long
from tenderfx.operators.rate_requests import resolve_requests
from tenderfx.operators.rate_series import build_daily_rates
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.rate_files import (
    to_long_file_schema,
    read_long_rates,
    write_long_rates,
)
from tenderfx.sources.storage import create_scratch_dir
from tenderfx.sources.tables import write_csv


def monthly_fx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly mean rates per USD from the quote log and write long and wide files."""
    inputs = Inputs(spark, data_dir)
    prefix = f"{create_scratch_dir(spark, 'rates')}/rates"
    return to_long_file_schema(
        rates_from_quotes(inputs.quotes, inputs.ticker_map, prefix)
    )


def monthly_fx_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly mean rates from the wide downloads, with one column per local currency."""
    inputs = Inputs(spark, data_dir)
    prefix = f"{create_scratch_dir(spark, 'rates')}/rates"
    rates_df = rates_from_downloads(
        inputs.downloads, inputs.ticker_map, prefix, include_usd=False
    )
    return long_to_wide(rates_df, LOCAL_CURRENCIES).toDF(
        "date", *map(str.lower, LOCAL_CURRENCIES)
    )


def daily_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rates used for the monthly means, each labelled with its ticker's role."""
    inputs = Inputs(spark, data_dir)
    return build_daily_rates(inputs.study_closes(), inputs.ticker_map)


def rate_sheet_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored wide rate sheet into the long-format file used by the tender analysis."""
    path = f"{create_scratch_dir(spark, 'rates')}/rates_long"
    write_long_rates(
        wide_to_long(Inputs(spark, data_dir).table("rate_sheet"), "rate_month"), path
    )
    return to_long_file_schema(read_long_rates(spark, path))


def monthly_rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new monthly means into the stored rates and return each row with its outcome."""
    inputs = Inputs(spark, data_dir)
    history = RateHistory(spark, create_scratch_dir(spark, "rates"))
    history.start_from(inputs.rates)
    refreshed_df = history.refresh(inputs.fresh_rates())
    return refreshed_df.withColumnRenamed("month", "rate_month")


def cross_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for every pair of mapped currencies."""
    return cross_rates.build_cross_rate_table(Inputs(spark, data_dir).legs())


def latest_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cross rate for every pair of mapped currencies."""
    return cross_rates.latest_cross_rates(Inputs(spark, data_dir).legs())


def rate_requests_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the rate on its date or to the latest rate, as requested."""
    inputs = Inputs(spark, data_dir)
    return resolve_requests(inputs.table("rate_requests"), inputs.legs())


def rate_requests_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the currency-month pairs required by furniture tenders to a request file."""
    request_path = f"{create_scratch_dir(spark, 'requests')}/requests"
    requests_df = export_requests(Inputs(spark, data_dir).tenders, request_path)
    return requests_df.withColumnRenamed("currency", "tender_value_currency")


def tender_rates_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the EUR rate for each currency-month pair required by furniture tenders."""
    inputs = Inputs(spark, data_dir)
    request_path = f"{create_scratch_dir(spark, 'requests')}/requests"
    export_requests(inputs.tenders, request_path)
    resolved_df = answer_requests(request_path, inputs.quotes, inputs.ticker_map)
    return resolved_df.withColumnRenamed("currency", "tender_value_currency")


def request_file_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record in a user's request file with its EUR rate.

    The archived requests are first written to CSV to recreate the job's input file.
    """
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "request-file")
    requests_df = inputs.table("rate_requests").select(
        "request_id", "base_currency", "request_date"
    )
    request_path = f"{scratch_dir}/requests"
    write_csv(
        requests_df.toDF("request_id", "tender_value_currency", "month"), request_path
    )
    enriched_df = enrich_request_file(
        request_path, inputs.quotes, inputs.ticker_map, f"{scratch_dir}/answers"
    )
    return enriched_df.withColumn("request_id", enriched_df.request_id.cast("long"))

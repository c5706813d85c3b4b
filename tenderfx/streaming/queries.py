"""Run each streaming job once over all data in ``data_dir`` and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderfx.plans.inputs import Inputs
from tenderfx.sources.storage import create_scratch_dir
from tenderfx.streaming import rates, tenders
from tenderfx.streaming.live_conversion import start_live_conversion


def stream_tender_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they are delivered and return the accepted, cleaned records."""
    inputs = Inputs(spark, data_dir, heavy=True)
    folder = create_scratch_dir(spark, "deliveries")
    job = tenders.ingest_deliveries(
        inputs.stream("tender_files"), inputs.legend, folder
    )
    accepted = job.result().where(col("outcome") == "accepted")
    return accepted.select(
        "file_id", "source", "ocid", "released_at", "amount", "currency"
    )


def stream_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count, mean, min and max of furniture tender values per country."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "country-values")
    job = tenders.maintain_country_value_stats(
        inputs.stream("tenders"), inputs.legend, inputs.rates, folder
    )
    return job.result()


def stream_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per rate that furniture tenders need but the rate table is missing."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "rate-requests")
    return tenders.request_missing_rates(
        inputs.stream("tenders"), inputs.rates, folder
    ).result()


def stream_release_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate releases, returning each one once regardless of how often it is exported."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "releases")
    deduplicated = tenders.deduplicate_releases(
        inputs.stream("tenders"), folder
    ).result()
    return deduplicated.select(
        "source_file", "release_id", "ocid", "release_date", "tender_value_amount"
    )


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed health metrics per publisher and arrival week."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "arrivals")
    return tenders.maintain_weekly_arrival_counts(
        inputs.stream("tenders"), folder
    ).result()


def stream_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean closing rate per ticker, updated as quotes are revised."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "monthly-rates")
    return rates.start_monthly_rates_stream(
        inputs.stream("fx_quotes"), inputs.ticker_map, folder
    ).result()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid closing rate for each mapped ticker."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "latest-rates")
    return rates.start_latest_rates_stream(
        inputs.stream("fx_quotes"), inputs.ticker_map, folder
    ).result()


def stream_live_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tenders at their release day's closing rate, regardless of which arrives first."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_dir(spark, "live-conversion")
    job = start_live_conversion(
        inputs.stream("tenders"), inputs.stream("fx_quotes"), inputs.ticker_map, folder
    )
    converted = job.result()
    return converted.select(
        "row_id", "currency", "release_day", "rate_units_per_usd", "value_usd"
    )

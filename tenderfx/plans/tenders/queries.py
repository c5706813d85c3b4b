"""Queries for cleaned tenders, their USD and EUR values, and mean values per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from tenderfx.jobs.country_values import quotes_to_values, write_value_report
from tenderfx.jobs.current_tenders import CurrentTenders
from tenderfx.jobs.ingest import write_clean_tenders
from tenderfx.operators import conversion, processes
from tenderfx.operators.conversion import RATE_COLUMN
from tenderfx.operators.distributions import mean_by_group
from tenderfx.operators.rate_requests import with_month_start_rate
from tenderfx.operators.rate_series import upsert_monthly_rates
from tenderfx.operators.selection import FURNITURE, with_topics
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.rate_files import read_long_rates, write_long_rates
from tenderfx.sources.storage import create_scratch_dir

CONVERSION_COLUMNS = (
    "row_id",
    "source",
    "month",
    "currency",
    "amount",
    RATE_COLUMN,
    "value_usd",
)
N_LOADS = 3


def tenders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders with country, numeric link and amount, UTC time and coalesced currency."""
    inputs = Inputs(spark, data_dir, heavy=True)
    cleaned_df = write_clean_tenders(
        inputs.tenders, inputs.legend, create_scratch_dir(spark, "clean")
    )
    return cleaned_df.select(
        "row_id", "source", "x_link", "amount", "released_at", "month", "currency"
    )


def tenders_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tender to USD at its monthly rate, with a status explaining any failure."""
    return Inputs(spark, data_dir).valued().select(*CONVERSION_COLUMNS, "status")


def furniture_tenders_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return furniture tenders worth between 100 and 10,000 USD, using the long rate file."""
    inputs = Inputs(spark, data_dir)
    rate_path = f"{create_scratch_dir(spark, 'rates')}/rates_long"
    write_long_rates(inputs.rates, rate_path)
    rates_df = read_long_rates(spark, rate_path)
    furniture_df = conversion.select_and_convert(
        inputs.tenders, inputs.legend, rates_df, FURNITURE
    )
    return furniture_df.select(*CONVERSION_COLUMNS)


def furniture_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full value report and return the mean furniture value per country."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "report")
    return write_value_report(inputs.tenders, inputs.legend, inputs.rates, scratch_dir)


def quotes_to_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean furniture value per country using monthly rates from the quote log."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "quotes-to-values")
    return quotes_to_values(
        inputs.tenders, inputs.legend, inputs.quotes, inputs.ticker_map, scratch_dir
    )


def topic_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tender counts and mean in-bounds value per country for every keyword topic."""
    inputs = Inputs(spark, data_dir, heavy=True)
    in_bounds_value = when(FURNITURE.in_bounds(), col("value_usd"))
    tagged_df = with_topics(inputs.valued(), inputs.table("search_keywords"))
    return tagged_df.groupBy("topic", "source").agg(
        count("*").alias("n_matching"),
        count(in_bounds_value).alias("n_tenders"),
        avg(in_bounds_value).alias("mean_value_usd"),
    )


def process_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean furniture value per country using only each process's latest release."""
    # Evaluate the predicates before deduplicating to keep the text columns out of the shuffle.
    eligible_value = when(FURNITURE.in_bounds() & FURNITURE.matches(), col("value_usd"))
    releases_df = (
        Inputs(spark, data_dir)
        .valued()
        .withColumn("value_usd", eligible_value)
        .select(*processes.PROCESS_KEY, *processes.RELEASE_ORDER, "source", "value_usd")
    )
    means_df = mean_by_group(processes.get_latest_releases(releases_df))
    return means_df.withColumnRenamed("n_tenders", "n_processes")


def tender_value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount changes between consecutive releases of each process."""
    return processes.find_amount_revisions(Inputs(spark, data_dir).parsed())


def current_tenders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all tenders in several batches and return the latest release of each process."""
    current_tenders = CurrentTenders(
        spark, create_scratch_dir(spark, "current-tenders")
    )
    current_tenders.catch_up(Inputs(spark, data_dir).tenders, N_LOADS)
    return current_tenders.read().select(
        "source_file",
        "ocid",
        "row_id",
        "released_at",
        "tender_status",
        "amount",
        "currency",
    )


def furniture_tenders_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each furniture tender to EUR at the rate on the first day of its month."""
    inputs = Inputs(spark, data_dir)
    furniture_df = inputs.cleaned().where(FURNITURE.matches())
    amounts_df = furniture_df.select("row_id", "source", "currency", "month", "amount")
    with_rate_df = with_month_start_rate(amounts_df, inputs.legs())
    return with_rate_df.withColumn("value_eur", col("amount") * col("rate"))


def tenders_usd_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tender to USD at the latest close as of its release, looking back one week."""
    inputs = Inputs(spark, data_dir)
    converted_df = conversion.convert_at_last_close(inputs.parsed(), inputs.legs())
    return converted_df.select(
        "row_id", "currency", "quote_date", RATE_COLUMN, "value_usd"
    )


def rate_gap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tenders that fall into gaps in the stored rates using interpolated rates."""
    inputs = Inputs(spark, data_dir)
    recovered_df = conversion.convert_with_interpolated_rates(
        inputs.parsed(), inputs.rates
    )
    return recovered_df.select(
        "row_id", "currency", "month", "estimated_rate", "value_usd"
    )


def rate_revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's mean value and included tenders before and after a rate refresh."""
    inputs = Inputs(spark, data_dir)
    refreshed_df = upsert_monthly_rates(inputs.rates, inputs.fresh_rates())
    return conversion.compare_means_across_rates(
        inputs.cleaned(), inputs.rates, refreshed_df
    )

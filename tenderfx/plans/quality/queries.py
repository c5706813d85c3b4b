"""Data quality queries for the unioned tenders: profiling, data loss reports and repairs."""

from pyspark.sql import DataFrame, SparkSession

from tenderfx.operators import profiles, recovery
from tenderfx.operators.amount_repair import repair_amounts
from tenderfx.operators.cleaning import count_currency_fills
from tenderfx.operators.conversion import compute_funnel_counts
from tenderfx.operators.date_repair import repair_release_timestamps
from tenderfx.operators.processes import find_cross_publisher_duplicates
from tenderfx.operators.rate_requests import (
    compute_suspect_rate_exposure,
    aggregate_required_rates,
    find_missing_rates,
)
from tenderfx.plans.inputs import Inputs


def currency_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing currencies per publisher before and after coalescing the fallback columns."""
    return count_currency_fills(Inputs(spark, data_dir).tenders)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the furniture tenders silently dropped at each analysis stage, per country."""
    funnel_df = compute_funnel_counts(Inputs(spark, data_dir).valued())
    return funnel_df.withColumnRenamed("n_matching", "n_furniture")


def missing_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report currency-month pairs with no usable stored rate and the total amount affected."""
    inputs = Inputs(spark, data_dir)
    missing_df = find_missing_rates(
        aggregate_required_rates(inputs.parsed()), inputs.rates
    )
    return missing_df.select("currency", "month", "reason", "n_tenders", "total_amount")


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness per publisher, distinguishing nulls from empty values."""
    tenders_df = Inputs(spark, data_dir).tenders
    export_columns = tenders_df.drop("row_id", "source_file", "loaded_at").columns
    return profiles.profile_columns(tenders_df, export_columns)


def amount_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amount formats per publisher, including those standard cleaning cannot parse."""
    return profiles.profile_amounts(Inputs(spark, data_dir).tenders)


def release_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable, shifted, future and late release dates per publisher."""
    return profiles.profile_release_dates(Inputs(spark, data_dir).parsed())


def currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders with conflicting currency columns, where the coalesced value may be wrong."""
    return profiles.find_currency_conflicts(Inputs(spark, data_dir).tenders)


def cross_publisher_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders duplicated across a country's publishers and so double-counted in its mean."""
    return find_cross_publisher_duplicates(
        Inputs(spark, data_dir, heavy=True).cleaned()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct process and buyer counts for each country, per year and overall."""
    return profiles.estimate_distinct_ids(Inputs(spark, data_dir).cleaned())


def release_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release timestamps in any year-month-day format and report the parse status."""
    repaired_df = repair_release_timestamps(Inputs(spark, data_dir).tenders)
    return repaired_df.select(
        "row_id", "source_file", "release_date", "released_at", "status"
    )


def amounts_locale_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tender amounts using each publisher's separators, unit words and magnitudes."""
    return repair_amounts(Inputs(spark, data_dir, heavy=True).converted())


def currency_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair blank, padded or lowercase currency codes and convert the affected tenders to USD."""
    inputs = Inputs(spark, data_dir)
    repaired_df = recovery.repair_currencies(inputs.parsed(), inputs.rates)
    return repaired_df.select(
        "row_id", "source_file", "written_currency", "currency", "value_usd"
    )


def repaired_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean furniture value per country before and after repairing recoverable tenders."""
    inputs = Inputs(spark, data_dir, heavy=True)
    return recovery.compare_with_repairs(inputs.valued(), inputs.rates)


def suspect_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible stored rates used in conversions and the tender value affected."""
    inputs = Inputs(spark, data_dir)
    return compute_suspect_rate_exposure(
        aggregate_required_rates(inputs.parsed()), inputs.rates
    )

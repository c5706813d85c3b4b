"""Queries for tender value in USD by month, category, buyer and procurement method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, year

from tenderfx.operators import buyers, processes, spend
from tenderfx.operators.cleaning import with_source
from tenderfx.operators.ranking import top_n_per_group
from tenderfx.plans.inputs import Inputs


def monthly_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly tender value per country, with a trailing 12-month mean."""
    return spend.compute_monthly_spend(Inputs(spark, data_dir).spending())


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tender value by country, year and category, with subtotals and furniture's share."""
    rollup_df = spend.rollup_by_category(Inputs(spark, data_dir).spending())
    return rollup_df.withColumnRenamed("matching_share", "furniture_share")


def constant_rate_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly tender value at constant 2020 rates to separate real change from FX moves."""
    inputs = Inputs(spark, data_dir)
    return spend.compute_constant_currency_spend(inputs.spending(), inputs.rates)


def top_tenders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest furniture tenders per country and year, ignoring the value bounds."""
    detail_columns = ["row_id", "value_usd", "tender_title"]
    furniture_df = Inputs(spark, data_dir).all_furniture()
    yearly_df = furniture_df.select(
        "source", year("month").alias("year"), *detail_columns
    )
    top_df = top_n_per_group(
        yearly_df, ["source", "year"], [desc("value_usd"), "row_id"], 10
    )
    return top_df.select("source", "year", "position", *detail_columns)


def competition_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tenderer counts and median value per country and procurement method."""
    return spend.compute_competition_stats(Inputs(spark, data_dir).valued())


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each country's tender value among its largest buyers."""
    return buyers.compute_buyer_concentration(Inputs(spark, data_dir).spending())


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that refer to the same buyer across a country's exports and name changes."""
    inputs = Inputs(spark, data_dir)
    return buyers.resolve_buyer_identities(with_source(inputs.tenders, inputs.legend))


def award_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in days from tender notice to award for each country's processes."""
    return processes.compute_days_to_award(Inputs(spark, data_dir).cleaned())

"""Statistics from the furniture analysis, computed over all tenders without filtering."""

from pyspark.sql import DataFrame, SparkSession

from tenderfx.operators import distributions
from tenderfx.operators.cleaning import parse_tenderer_count
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.storage import materialize


def mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean USD value per country."""
    return distributions.mean_by_group(Inputs(spark, data_dir).valued())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, exact quartiles, mean and missing count of the USD values."""
    values_df = materialize(Inputs(spark, data_dir).converted().select("value_usd"))
    return distributions.summarize(values_df)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the USD values per country."""
    return distributions.compute_boxplot_stats(Inputs(spark, data_dir).valued())


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of USD value against tenderer count."""
    points_df = (
        Inputs(spark, data_dir)
        .converted()
        .withColumn("n_tenderers", parse_tenderer_count())
    )
    return distributions.count_points(points_df, ["value_usd", "n_tenderers"])

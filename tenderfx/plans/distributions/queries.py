"""Summary statistics, chart data and robust estimates of tender values."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderfx.models.bands import compute_size_bands
from tenderfx.models.bootstrap import bootstrap_mean_intervals
from tenderfx.models.clipping import compute_sigma_clipped_means
from tenderfx.operators import distributions
from tenderfx.operators.cleaning import count_per_source, parse_tenderer_count
from tenderfx.operators.filters import dropna_without_pushdown
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.storage import materialize


def _materialize_furniture_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(Inputs(spark, data_dir).furniture().select("value_usd"))


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tenders per country, for a bar chart."""
    inputs = Inputs(spark, data_dir)
    return count_per_source(inputs.tenders, inputs.legend)


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, exact quartiles and mean of furniture tender values."""
    return distributions.summarize(_materialize_furniture_values(spark, data_dir)).drop(
        "n_missing"
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of furniture tender values with automatic, round-number bin edges."""
    return distributions.histogram(_materialize_furniture_values(spark, data_dir))


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count furniture tenders per distinct value, for a bar chart."""
    counts_df = distributions.count_points(
        Inputs(spark, data_dir).furniture(), ["value_usd"]
    )
    return counts_df.withColumnRenamed("n_points", "n_tenders")


def value_boxplot_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of furniture tender values per country."""
    return distributions.compute_boxplot_stats(Inputs(spark, data_dir).furniture())


def value_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furniture tenders that are outliers in their country, without applying value bounds."""
    values_df = (
        Inputs(spark, data_dir).all_furniture().select("row_id", "source", "value_usd")
    )
    outliers_df = distributions.with_boxplot_stats(values_df).where(
        col("side").isNotNull()
    )
    return outliers_df.select(*values_df.columns, "side", "lower_hinge", "upper_hinge")


def value_tenderers_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of furniture value against tenderer count, coloured by country."""
    points_df = (
        Inputs(spark, data_dir)
        .furniture()
        .withColumn("n_tenderers", parse_tenderer_count())
    )
    return distributions.count_points(
        points_df, ["value_usd", "n_tenderers"], colour="source"
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 tenders uniformly per country, for plotting value against tenderer count."""
    converted_df = (
        Inputs(spark, data_dir)
        .valued()
        .withColumn("n_tenderers", parse_tenderer_count())
    )
    axis_columns = ["value_usd", "n_tenderers"]
    points_df = dropna_without_pushdown(
        converted_df.select("source", "row_id", *axis_columns), axis_columns
    )
    sample_df = distributions.sample_per_group(points_df, "source", "row_id", size=200)
    return sample_df.select("source", "position", "n_eligible", "row_id", *axis_columns)


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 99th percentile of all tender values per country in one pass."""
    return distributions.approximate_quantiles(Inputs(spark, data_dir).valued())


def mean_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each country's mean furniture value."""
    return bootstrap_mean_intervals(Inputs(spark, data_dir).furniture())


def clipped_mean_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean furniture value per country using sigma clipping instead of fixed bounds."""
    clipped_df = compute_sigma_clipped_means(Inputs(spark, data_dir).all_furniture())
    return clipped_df.select(
        "source",
        "n_values",
        "n_kept",
        col("n_passes").alias("n_rounds"),
        "min_value_usd",
        "max_value_usd",
        "mean_value_usd",
    )


def value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tender values into five size bands, as a guide for choosing value bounds."""
    return compute_size_bands(Inputs(spark, data_dir).converted())


def value_bounds_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each country's mean furniture value is to the value bounds."""
    bounds = list(product([10, 100, 1000], [5000, 10_000, 100_000, 1_000_000]))
    return distributions.mean_within_bounds(
        Inputs(spark, data_dir).all_furniture(), bounds
    )

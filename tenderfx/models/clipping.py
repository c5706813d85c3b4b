"""Outlier removal by iterative sigma clipping of log values, as an alternative to fixed bounds."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, stddev_pop

from tenderfx.operators.columns import union_by_name
from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
LOG_TOLERANCE = 1e-12


def compute_sigma_clipped_means(
    tenders_df: DataFrame, n_sigmas: float = 3.0
) -> DataFrame:
    """Sigma-clip each source's positive values until convergence and return summary statistics.

    A value is an outlier if its log is more than ``n_sigmas`` population standard deviations from
    the mean log of the retained values. Retained values always form an interval, so each iteration
    stores one row of state per source and never rewrites the values. A source has converged once
    neither its min nor its max is an outlier, and is skipped in later iterations.
    """
    values_df = materialize(tenders_df.select("source", "value_usd")).where(
        col("value_usd") > 0
    )

    def is_outlier(column: str) -> Column:
        deviation = F.abs(log(column) - col("log_mean"))
        return deviation > n_sigmas * col("log_sigma") + LOG_TOLERANCE

    has_outliers = is_outlier("min_value_usd") | is_outlier("max_value_usd")
    is_within_bounds = col("value_usd").between(
        col("min_value_usd"), col("max_value_usd")
    )
    retained_df = values_df
    n_values = F.count("*")
    converged_dfs = []
    for iteration in count():
        stats_df = materialize(_summarize_by_source(retained_df, n_values))
        converged_dfs.append(
            stats_df.where(~has_outliers).withColumn("n_passes", lit(iteration))
        )
        unconverged_df = stats_df.where(has_outliers)
        if unconverged_df.isEmpty():
            return union_by_name(converged_dfs).drop("log_mean", "log_sigma")
        candidates_df = lookup_join(values_df, unconverged_df, ["source"], "inner")
        retained_df = candidates_df.where(is_within_bounds & ~is_outlier("value_usd"))
        n_values = F.max("n_values")


def _summarize_by_source(values_df: DataFrame, n_values: Column) -> DataFrame:
    return values_df.groupBy("source").agg(
        n_values.alias("n_values"),
        F.count("*").alias("n_kept"),
        F.min("value_usd").alias("min_value_usd"),
        F.max("value_usd").alias("max_value_usd"),
        avg("value_usd").alias("mean_value_usd"),
        avg(log("value_usd")).alias("log_mean"),
        stddev_pop(log("value_usd")).alias("log_sigma"),
    )

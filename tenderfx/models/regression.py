"""Least-squares fits, computed from aggregated moments in a single scan of the tenders."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    lit,
    log,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tenderfx.functions.names import literal_map
from tenderfx.operators.sizes import collect_bounded
from tenderfx.sources.storage import materialize

MAX_YEARS = 1000


def fit_lines(points_df: DataFrame, group_col: str, x: str, y: str) -> DataFrame:
    """Fit a linear regression of ``y`` on ``x`` per group and compute the Pearson correlation.

    Rows with a null ``x`` or ``y`` are ignored. Statistics that are undefined because ``x`` or
    ``y`` is constant are returned as null.
    """
    masked_df = points_df.select(
        group_col,
        when(col(y).isNotNull(), col(x)).alias(x),
        when(col(x).isNotNull(), col(y)).alias(y),
    )
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = when(x_varies, try_divide(covar_pop(x, y), var_pop(x)))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    fits_df = masked_df.groupBy(group_col).agg(
        count(x).alias("n_points"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
    return fits_df.where(col("n_points") > 0)


def fit_source_and_year(values_df: DataFrame) -> DataFrame:
    """Regress log value on source and year fixed effects, returning observed and fitted values.

    The result has one row per source and year. Source effects are absorbed in Spark by demeaning
    within each source (Frisch-Waugh-Lovell theorem). This leaves one equation per year, regardless
    of the number of sources and tenders.
    """
    by_source_year = values_df.groupBy("source", F.year("month").alias("year"))
    source_year_df = materialize(
        by_source_year.agg(
            count("*").alias("n_tenders"), avg(log("value_usd")).alias("log_mean")
        )
    )
    source_window = Window.partitionBy("source")
    n_tenders = col("n_tenders")
    share = col("share")
    stats_df = source_year_df.withColumn(
        "share", n_tenders / F.sum(n_tenders).over(source_window)
    ).withColumns(
        {
            "source_mean": F.sum(share * col("log_mean")).over(source_window),
            "shares": map_from_entries(
                collect_list(struct("year", "share")).over(source_window)
            ),
        }
    )
    year_effect = literal_map(_solve_year_effects(stats_df)).cast("map<int, double>")[
        col("year")
    ]
    fitted_log = (
        col("source_mean")
        + year_effect
        - F.sum(share * year_effect).over(source_window)
    )
    return stats_df.select(
        "source",
        "year",
        "n_tenders",
        exp("log_mean").alias("observed_usd"),
        exp(fitted_log).alias("fitted_usd"),
    )


def _solve_year_effects(stats_df: DataFrame) -> dict[int, float]:
    """Solve the normal equations. The system is singular, but all solutions give the same fit."""
    year_rows = collect_bounded(stats_df.select("year").distinct(), "years", MAX_YEARS)
    years = sorted(year for (year,) in year_rows)
    if not years:
        return {}
    n_tenders = col("n_tenders")
    year_sums_df = stats_df.groupBy("year").agg(
        F.sum(n_tenders),
        F.sum(n_tenders * (col("log_mean") - col("source_mean"))),
        *[F.sum(n_tenders * coalesce(col("shares")[year], lit(0.0))) for year in years],
    )
    year_sums = np.array(sorted(year_sums_df.collect()), dtype=float)
    counts = year_sums[:, 1]
    residuals = year_sums[:, 2]
    cross_products = year_sums[:, 3:]
    # Scaling puts the eigenvalues in [0, 1], so a fixed tolerance can identify the zero ones.
    scale = 1 / np.sqrt(counts)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.eye(len(years)) - cross_products * np.outer(scale, scale)
    )
    eigenvectors = eigenvectors[:, eigenvalues > 1e-12]
    eigenvalues = eigenvalues[eigenvalues > 1e-12]
    effects = scale * (
        eigenvectors @ (eigenvectors.T @ (scale * residuals) / eigenvalues)
    )
    return dict(zip(years, effects.tolist()))

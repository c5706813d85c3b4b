"""Release history and duplicate detection for contracting processes with multiple releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_seconds, when

from tenderfx.functions.dates import SECONDS_PER_DAY, utc_day
from tenderfx.functions.text import empty_to_null, normalize_name
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.order_statistics import (
    compute_order_statistics,
    quantile_position,
)
from tenderfx.operators.ranking import latest_per_key, with_lag
from tenderfx.sources.storage import materialize

PROCESS_KEY = ("source_file", "ocid")
RELEASE_ORDER = ("released_at", "loaded_at", "row_id")


def has_process_id() -> Column:
    """Return a condition that is true when ``ocid`` is neither null nor empty."""
    return col("ocid").isNotNull() & (col("ocid") != "")


def get_latest_releases(parsed: DataFrame) -> DataFrame:
    """Return the latest release per process. Each row without a process id is a separate process."""
    keyed = parsed.withColumn("lone_row", when(~has_process_id(), col("row_id")))
    return latest_per_key(keyed, [*PROCESS_KEY, "lone_row"], RELEASE_ORDER).drop(
        "lone_row"
    )


def find_amount_revisions(parsed: DataFrame) -> DataFrame:
    """Return the releases with the same currency as the previous release but a different amount."""
    with_process_id = parsed.where(has_process_id())
    releases = materialize(
        with_process_id.select(*PROCESS_KEY, *RELEASE_ORDER, "currency", "amount")
    )
    valid_releases = releases.dropna().where(col("amount") > 0)
    lag_cols = {f"previous_{name}": name for name in ("row_id", "currency", "amount")}
    return (
        with_lag(valid_releases, PROCESS_KEY, RELEASE_ORDER, lag_cols)
        .where(col("currency") == col("previous_currency"))
        .where(col("amount") != col("previous_amount"))
        .select(
            "row_id", "ocid", "previous_row_id", "currency", "previous_amount", "amount"
        )
        .withColumn("ratio", col("amount") / col("previous_amount"))
    )


def compute_days_to_award(cleaned: DataFrame) -> DataFrame:
    """Compute the median and p90 days from first tender notice to first award notice, per source.

    Processes that lack either notice, or whose award predates the tender, are excluded.
    """
    notices = cleaned.where(
        has_process_id() & col("release_tag").isin("tender", "award")
    )
    tendered_at, awarded_at = (
        unix_seconds(F.min(when(col("release_tag") == tag, col("released_at"))))
        for tag in ("tender", "award")
    )
    days = ((awarded_at - tendered_at) / SECONDS_PER_DAY).alias("days")
    durations = notices.groupBy("source", *PROCESS_KEY).agg(days)
    valid_durations = materialize(
        durations.where(col("days") >= 0).select("source", "days")
    )
    positions = {
        "median_days": quantile_position(0.5),
        "p90_days": quantile_position(0.9),
    }
    stats = compute_order_statistics(valid_durations, "days", ["source"], positions)
    return stats.select("source", col("n_values").alias("n_processes"), *positions)


def find_cross_publisher_duplicates(cleaned: DataFrame) -> DataFrame:
    """Return the rows that match another publisher's on country, day, currency, amount and title.

    Groups are aggregated and joined back to the rows, which avoids a pairwise self-join.
    """
    keys = ["source", "release_day", "currency", "amount", "title"]
    normalized = cleaned.withColumns(
        {
            "release_day": utc_day("released_at"),
            "title": empty_to_null(normalize_name("tender_title")),
        }
    )
    candidates = materialize(normalized.select("row_id", "source_file", *keys)).dropna()
    groups = candidates.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"),
        count_distinct("source_file").alias("n_files"),
    )
    duplicates = lookup_join(
        candidates, groups.where(col("n_files") > 1), keys, "inner"
    )
    return duplicates.select("row_id", "source", "first_row_id", "n_files")

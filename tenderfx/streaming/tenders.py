"""Structured Streaming jobs for incoming export files and tender records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tenderfx.functions.dates import utc_week
from tenderfx.functions.names import named
from tenderfx.operators.cleaning import (
    CURRENCY_COLUMNS,
    clean_tenders,
    is_late,
    parse_tenders,
)
from tenderfx.operators.conversion import has_usable_rate, select_and_convert
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.rate_requests import RATE_KEY, select_rate_keys
from tenderfx.operators.selection import FURNITURE, MAIN_TEXT_COLUMNS, Selection
from tenderfx.operators.stacking import parse_csv_columns
from tenderfx.sources.exports import read_deliveries
from tenderfx.streaming.sinks import StreamJob, append_to_table, upsert_to_table
from tenderfx.streaming.state import (
    limit_state_partitions,
    deduplicate,
    use_rocksdb_state_store,
)

# A stream's schema is fixed when it starts; these export fields become top-level columns.
STREAMED_COLUMNS = (
    "x_link",
    "release_id",
    "ocid",
    "release_date",
    *MAIN_TEXT_COLUMNS,
    "tender_value_amount",
    *CURRENCY_COLUMNS,
)

# Ingestion metadata columns, which are not part of a release's content.
ARRIVAL_COLUMNS = ("row_id", "loaded_at", "x_link")


def ingest_deliveries(
    deliveries: DataFrame,
    legend: DataFrame,
    folder: str,
    extra_columns: Sequence[str] = (),
    every: str | None = None,
) -> StreamJob:
    """Parse each delivered export using its own header and append the cleaned records.

    Fields outside the schema, such as those added by a later header, go to the ``other_cells`` map.
    Records with too many fields are written to the ``outcome=quarantined`` partition of the same
    table as ``outcome=accepted``, so that both are committed together.
    """
    column_names = [*STREAMED_COLUMNS, *extra_columns]
    parsed_df = parse_csv_columns(
        read_deliveries(deliveries), column_names, with_others=True
    )
    cleaned_df = clean_tenders(parsed_df, legend)
    outcome = when(col("rejected_record").isNull(), "accepted").otherwise("quarantined")
    return append_to_table(
        cleaned_df.withColumn("outcome", outcome), folder, every, ["outcome"]
    )


def maintain_country_value_stats(
    tenders: DataFrame,
    legend: DataFrame,
    rates: DataFrame,
    folder: str,
    selection: Selection = FURNITURE,
    every: str | None = None,
) -> StreamJob:
    """Upsert the count and the mean, min and max USD value of the selected tenders per country."""
    converted_df = select_and_convert(tenders, legend, rates, selection)
    stats_df = converted_df.groupBy("source").agg(
        count("*").alias("n_tenders"),
        avg("value_usd").alias("mean_value_usd"),
        F.min("value_usd").alias("min_value_usd"),
        F.max("value_usd").alias("max_value_usd"),
    )
    return upsert_to_table(stats_df, ["source"], folder, every)


def request_missing_rates(
    tenders: DataFrame,
    rates: DataFrame,
    folder: str,
    selection: Selection = FURNITURE,
    every: str | None = None,
) -> StreamJob:
    """Append the distinct (currency, month) keys of matching tenders that have no usable rate."""
    required_keys = select_rate_keys(parse_tenders(tenders.where(selection.matches())))
    available_keys = rates.where(has_usable_rate()).select(*RATE_KEY)
    missing_keys = deduplicate(
        lookup_join(required_keys, available_keys, RATE_KEY, "left_anti"), RATE_KEY
    )
    requests_df = missing_keys.withColumnRenamed("currency", "tender_value_currency")
    with limit_state_partitions(tenders.sparkSession):
        return append_to_table(requests_df, folder, every)


def deduplicate_releases(
    tenders: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Deduplicate releases by content and append the first occurrence with all its columns.

    Duplicates can arrive arbitrarily late, so state is never evicted. The state is one SHA-256
    digest per release, stored on disk.
    """
    content = struct(*map(named, sorted(tenders.drop(*ARRIVAL_COLUMNS).columns)))
    hashed_df = tenders.withColumn("_digest", unhex(sha2(to_json(content), 256)))
    deduplicated_df = deduplicate(hashed_df, ["_digest"]).drop("_digest")
    with use_rocksdb_state_store(tenders.sparkSession):
        return append_to_table(deduplicated_df, folder, every)


def maintain_weekly_arrival_counts(
    tenders: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert total, missing-date, missing-amount and late counts per publisher and arrival week."""
    arrivals_df = parse_tenders(tenders).withColumn("week_start", utc_week("loaded_at"))
    counts_df = arrivals_df.groupBy("source_file", "week_start").agg(
        count("*").alias("n_rows"),
        count_if(col("released_at").isNull()).alias("n_undated"),
        count_if(col("amount").isNull()).alias("n_no_amount"),
        count_if(is_late()).alias("n_late"),
    )
    return upsert_to_table(counts_df, ["source_file", "week_start"], folder, every)

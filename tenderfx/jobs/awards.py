"""Join award files to the tenders in the main export they were delivered with."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    regexp_replace,
    struct,
    unix_micros,
    when,
)

from tenderfx.functions.dates import MICROS_PER_HOUR
from tenderfx.functions.numbers import clean_number
from tenderfx.jobs.parallel import run_concurrently, write_tables
from tenderfx.operators.cleaning import CURRENCY_COLUMNS
from tenderfx.operators.conversion import (
    join_monthly_rates,
    usd_value,
    parse_and_convert_tenders,
)
from tenderfx.operators.joins import can_broadcast, lookup_join
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.operators.stacking import accepted, quarantined, parse_csv_columns
from tenderfx.sources.exports import EXPORT_SUFFIX, is_main_export, read_exports
from tenderfx.sources.storage import materialize, scratch_scope

AWARD_SUFFIX = "awards.csv"
LINKED_SUFFIXES = (EXPORT_SUFFIX, AWARD_SUFFIX)
AWARD_COLUMNS = ("x_link", "_link_main", "value_amount", "value_currency")
TENDER_COLUMNS = (
    "x_link",
    "ocid",
    "release_date",
    "tender_value_amount",
    *CURRENCY_COLUMNS,
)
LINK_KEY = ("main_file_id", "link")


@scratch_scope()
def link_awards(
    deliveries: DataFrame,
    legend: DataFrame,
    rates: DataFrame,
    output: str,
    selection: Selection = FURNITURE,
    files: str | DataFrame | None = None,
) -> DataFrame:
    """Join each award to its tender, write the result to ``<output>/awards`` and return it.

    Links are line numbers that repeat across files, so a link is resolved within one main export
    and only if it matches exactly one record. Awards are converted at the rate for their tender's
    month. Records with extra cells are written to ``<output>/quarantine``.

    ``files`` may point to a folder of unpacked deliveries, which lets large files be split across
    tasks. In that case ``deliveries`` only supplies the file names and delivery timestamps.
    """
    files = deliveries if files is None else files
    spark = deliveries.sparkSession
    file_pairs = materialize(match_awards_to_main_exports(deliveries))
    awards, tenders = run_concurrently(
        spark,
        lambda: materialize(
            parse_csv_columns(read_exports(spark, files, AWARD_SUFFIX), AWARD_COLUMNS)
        ),
        lambda: materialize(
            _read_linked_records(read_exports(spark, files), file_pairs, selection)
        ),
    )
    keyed_awards = lookup_join(accepted(awards), file_pairs, ["file_id"]).select(
        "file_id",
        col("x_link").alias("award_link"),
        "main_file_id",
        clean_number("_link_main").alias("link"),
        clean_number("value_amount").alias("amount"),
        col("value_currency").alias("currency"),
    )
    tender_struct = struct(
        "source", "ocid", "is_match", col("value_usd").alias("tender_usd"), "month"
    )
    unique_tender = when(count("*") == 1, F.max(tender_struct))
    tender_lookup = (
        parse_and_convert_tenders(accepted(tenders), legend, rates)
        .groupBy(
            col("file_id").alias("main_file_id"), clean_number("x_link").alias("link")
        )
        .agg(count("*").alias("n_matches"), unique_tender.alias("tender"))
    )
    linked_awards = (
        lookup_join(keyed_awards, tender_lookup, LINK_KEY)
        .select("*", "tender.*")
        .fillna({"n_matches": 0})
    )
    converted_awards = join_monthly_rates(linked_awards, rates).select(
        "file_id",
        "award_link",
        "main_file_id",
        "n_matches",
        "source",
        "ocid",
        "is_match",
        "tender_usd",
        usd_value().alias("award_usd"),
    )
    quarantine = quarantined(awards).union(quarantined(tenders))
    return write_tables(
        spark, {"awards": converted_awards, "quarantine": quarantine}, output
    )["awards"]


def match_awards_to_main_exports(deliveries: DataFrame) -> DataFrame:
    """Map each award ``file_id`` to its publisher's latest ``main_file_id`` as of delivery time.

    Deliveries may be skewed toward one publisher, so the window is partitioned by publisher and
    hour, and only the last export of each hour is carried forward to later hours.
    """
    suffix_pattern = "|".join(map(re.escape, LINKED_SUFFIXES))
    files = deliveries.where(col("file_name").rlike(rf"({suffix_pattern})\z")).select(
        "file_id",
        "delivered_at",
        regexp_replace("file_name", rf"({suffix_pattern})\z", "").alias("publisher"),
        floor(unix_micros("delivered_at") / MICROS_PER_HOUR).alias("hour"),
        when(is_main_export(), struct("delivered_at", "file_id")).alias("export"),
    )
    publisher_window = Window.partitionBy("publisher").orderBy("hour")
    previous_export = F.max("last").over(
        publisher_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_exports = files.groupBy("publisher", "hour").agg(
        F.max("export").alias("last")
    )
    hour_window = Window.partitionBy("publisher", "hour").orderBy("delivered_at")
    latest_export = coalesce(F.max("export").over(hour_window), "before")
    return (
        files.join(
            hourly_exports.withColumn("before", previous_export), ["publisher", "hour"]
        )
        .withColumn("main_file_id", latest_export.file_id)
        .where(col("export").isNull())
        .select("file_id", "main_file_id")
    )


def _read_linked_records(
    exports: DataFrame, file_pairs: DataFrame, selection: Selection
) -> DataFrame:
    """Parse the records of main exports referenced by awards, without shuffling their text."""
    linked_file_ids = materialize(
        file_pairs.select(col("main_file_id").alias("file_id")).distinct()
    )
    if use_broadcast := can_broadcast(linked_file_ids):
        exports = exports.join(broadcast(linked_file_ids), "file_id", "left_semi")
    text_columns = sorted(set(selection.columns) - set(TENDER_COLUMNS))
    parsed_df = parse_csv_columns(exports, [*TENDER_COLUMNS, *text_columns])
    records = parsed_df.withColumn("is_match", selection.matches()).drop(*text_columns)
    return (
        records
        if use_broadcast
        else lookup_join(records, linked_file_ids, ["file_id"], "left_semi")
    )

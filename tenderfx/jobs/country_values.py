"""Main analysis: compute the mean USD value of the selected tenders per country."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tenderfx.jobs.parallel import run_concurrently, write_tables
from tenderfx.jobs.rates import rates_are_published, rates_from_quotes
from tenderfx.operators import stacking
from tenderfx.operators.cleaning import (
    CURRENCY_COLUMNS,
    count_currency_fills,
    normalize_release_dates,
    with_source,
)
from tenderfx.operators.columns import union_by_name
from tenderfx.operators.conversion import select_and_convert, parse_and_convert_tenders
from tenderfx.operators.distributions import histogram, mean_by_group, summarize
from tenderfx.operators.filters import filter_without_pushdown
from tenderfx.operators.quotes import STUDY_PERIOD, Period
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.sources.exports import read_exports
from tenderfx.sources.rate_files import read_long_rates
from tenderfx.sources.storage import materialize, scratch_scope
from tenderfx.sources.tables import write_table

log = logging.getLogger(__name__)

FILL_STAGES = ["before", "after"]


@scratch_scope()
def analyse_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    rate_file: str,
    legend: DataFrame,
    output: str,
    selection: Selection = FURNITURE,
    null_cells: Sequence[str] = stacking.NULL_VALUES,
    lenient_dates: bool = False,
) -> DataFrame:
    """Compute country means from an export folder or deliveries table and a long-format rate file.

    Writes ``means``, ``currency_fills`` and ``quarantine`` to ``output``. The exports are scanned
    once, and their text columns are reduced to a keyword match flag.
    """
    records = _read_records(spark, exports, selection, null_cells)
    rates = read_long_rates(spark, rate_file)
    selected_df = _convert_and_filter_values(
        records, legend, rates, selection, lenient_dates
    )
    tables = {
        "means": mean_by_group(selected_df),
        "currency_fills": count_currency_fills(stacking.accepted(records)),
        "quarantine": stacking.quarantined(records),
    }
    return write_tables(spark, tables, output)["means"]


@scratch_scope()
def report_on_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    rate_file: str,
    legend: DataFrame,
    output: str,
    selection: Selection = FURNITURE,
    null_cells: Sequence[str] = stacking.NULL_VALUES,
    lenient_dates: bool = False,
) -> dict[str, DataFrame]:
    """Write the same report as ``write_value_report`` from a single scan of the raw exports.

    Returns the five report tables keyed by name. Also writes ``quarantine`` to ``output``.
    """
    records = _read_records(spark, exports, selection, null_cells)
    rates = read_long_rates(spark, rate_file)
    selected_df = _convert_and_filter_values(
        records, legend, rates, selection, lenient_dates
    )
    report, _ = run_concurrently(
        spark,
        lambda: _write_report(stacking.accepted(records), selected_df, legend, output),
        lambda: write_table(stacking.quarantined(records), f"{output}/quarantine"),
    )
    return report


def combine_report_tables(report: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five report tables into one DataFrame with a row per ``section`` and ``item``."""
    totals = (
        coalesce(F.sum(f"n_missing_{stage}"), lit(0)).alias(stage)
        for stage in FILL_STAGES
    )
    missing_counts = (
        report["currency_fills"].agg(*totals).unpivot([], FILL_STAGES, "item", "n")
    )
    summary = report["summary"].drop("n_missing").withColumnRenamed("n_values", "n")
    means = report["means"].select("source", "n_tenders", "mean_value_usd")
    bins = report["histogram"].withColumn("item", col("bin").cast("string"))
    sections = {
        "missing_currency": missing_counts,
        "count": report["tender_counts"].toDF("item", "n"),
        "mean": means.toDF("item", "n", "value_usd"),
        "summary": summary.unpivot("n", None, "item", "value_usd"),
        "histogram": bins.select(
            "item", col("n_values").alias("n"), "lower_edge", "upper_edge"
        ),
    }
    return union_by_name(
        table.select(lit(name).alias("section"), "*")
        for name, table in sections.items()
    )


def _read_records(
    spark: SparkSession,
    exports: str | DataFrame,
    selection: Selection,
    null_cells: Sequence[str],
) -> DataFrame:
    base_columns = ["release_date", "tender_value_amount", *CURRENCY_COLUMNS]
    text_columns = sorted(set(selection.columns) - set(base_columns))
    parsed_df = stacking.parse_csv_columns(
        read_exports(spark, exports), [*base_columns, *text_columns], null_cells
    )
    return materialize(
        parsed_df.withColumn("is_match", selection.matches()).drop(*text_columns)
    )


def _convert_and_filter_values(
    records: DataFrame,
    legend: DataFrame,
    rates: DataFrame,
    selection: Selection,
    lenient_dates: bool,
) -> DataFrame:
    matched_df = stacking.accepted(records.where("is_match"))
    normalized_df = normalize_release_dates(matched_df) if lenient_dates else matched_df
    return filter_without_pushdown(
        parse_and_convert_tenders(normalized_df, legend, rates), selection.in_bounds()
    )


@scratch_scope()
def write_value_report(
    tenders: DataFrame,
    legend: DataFrame,
    rates: DataFrame,
    output: str,
    selection: Selection = FURNITURE,
) -> DataFrame:
    """Analyse the combined tenders table and return the mean value and tender count per country.

    Writes ``means``, ``currency_fills``, ``tender_counts``, ``summary`` and ``histogram`` to
    ``output``. Text columns are scanned once; a second scan reads only file names and currencies.
    """
    selected_df = select_and_convert(tenders, legend, rates, selection)
    return _write_report(tenders, selected_df, legend, output)["means"]


def _write_report(
    tenders: DataFrame, selected_df: DataFrame, legend: DataFrame, output: str
) -> dict[str, DataFrame]:
    values, fill_counts = run_concurrently(
        tenders.sparkSession,
        lambda: materialize(selected_df.select("source", "value_usd")),
        lambda: write_table(count_currency_fills(tenders), f"{output}/currency_fills"),
    )
    by_source = with_source(fill_counts, legend).groupBy("source")
    counts = by_source.agg(F.sum("n_rows").alias("n_all_tenders"))
    tables = run_concurrently(
        tenders.sparkSession,
        lambda: write_table(
            counts.join(mean_by_group(values), "source"), f"{output}/means"
        ),
        lambda: write_table(counts, f"{output}/tender_counts"),
        lambda: write_table(summarize(values), f"{output}/summary"),
        lambda: write_table(histogram(values), f"{output}/histogram"),
    )
    table_names = "means", "tender_counts", "summary", "histogram"
    return dict(zip(table_names, tables), currency_fills=fill_counts)


@scratch_scope()
def quotes_to_values(
    tenders: DataFrame,
    legend: DataFrame,
    quotes: DataFrame,
    ticker_map: DataFrame,
    output: str,
    period: Period = STUDY_PERIOD,
    selection: Selection = FURNITURE,
) -> DataFrame:
    """Build the monthly rates, then compute country means from the long-format rate file.

    ``output`` must be specific to one run. When restarted with the same folder and period, the job
    reuses a complete rate file and rebuilds an incomplete one.
    """
    spark = tenders.sparkSession
    prefix = f"{output}/rates_{period.start}_{period.end}"
    if rates_are_published(spark, prefix):
        log.info("reusing the rates in %s_long", prefix)
    else:
        rates_from_quotes(quotes, ticker_map, prefix, period)
    selected_df = select_and_convert(
        tenders, legend, read_long_rates(spark, f"{prefix}_long"), selection
    )
    return write_table(mean_by_group(selected_df), f"{output}/means")

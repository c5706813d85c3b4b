"""Export the exchange rate requests for selected tenders, and look up the requested rates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tenderfx.functions.dates import parse_day_or_month
from tenderfx.operators.cleaning import parse_tenders
from tenderfx.operators.columns import require_columns
from tenderfx.operators.cross_rates import build_usd_legs
from tenderfx.operators.rate_requests import (
    count_requests,
    aggregate_required_rates,
    with_month_start_rate,
)
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.sources.rate_files import read_requests, write_requests
from tenderfx.sources.storage import materialize
from tenderfx.sources.tables import read_csv_as_text, write_csv

log = logging.getLogger(__name__)


def export_requests(
    tenders: DataFrame, request_file: str, selection: Selection = FURNITURE
) -> DataFrame:
    """Write the matching tenders' distinct (currency, month) pairs and return them with counts."""
    matching_tenders = parse_tenders(tenders.where(selection.matches()))
    required_rates = materialize(
        aggregate_required_rates(matching_tenders).drop("total_amount")
    )
    write_requests(required_rates, request_file)
    log.info(
        "%d tenders need %d different rates", *count_requests(required_rates).first()
    )
    return required_rates


def answer_requests(
    request_file: str, quotes: DataFrame, ticker_map: DataFrame, dest: str = "EUR"
) -> DataFrame:
    """Look up each request's exchange rate to ``dest`` on the first day of its month."""
    requests = read_requests(quotes.sparkSession, request_file)
    return with_month_start_rate(requests, build_usd_legs(quotes, ticker_map), dest)


def enrich_request_file(
    request_file: str,
    quotes: DataFrame,
    ticker_map: DataFrame,
    output: str,
    dest: str = "EUR",
) -> DataFrame:
    """Enrich a user's CSV file with ``rate_date`` and ``rate``, and write it to ``output``.

    The header must contain ``tender_value_currency`` and ``month`` (a date or ``YYYY-MM``). Input
    columns pass through as strings, except that existing ``rate_date`` and ``rate`` columns are
    replaced. Records with an unparseable date or no rate on that exact day are kept, with nulls.
    """
    requests = read_csv_as_text(quotes.sparkSession, request_file).drop(
        "rate_date", "rate"
    )
    require_columns(requests, ["tender_value_currency", "month"])
    parsed_requests = requests.select(
        struct("*").alias("record"),
        col("tender_value_currency").alias("currency"),
        parse_day_or_month("month").alias("month"),
    )
    with_rates = with_month_start_rate(
        parsed_requests, build_usd_legs(quotes, ticker_map), dest
    )
    enriched = with_rates.select("record.*", col("month").alias("rate_date"), "rate")
    write_csv(enriched, output)
    return enriched

"""Convert streaming tenders to USD at the closing rate of their release day.

A stream-stream join cannot retract a row when a quote is revised, and would keep every tender in
the state store. Instead, both streams feed one query that uses the output table as its state: each
micro-batch converts new tenders and recomputes stored tenders whose closing rate changed. The table
is partitioned by release month, so revisions scan only the months of the incoming quotes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tenderfx.functions.dates import utc_day
from tenderfx.functions.numbers import is_positive_finite
from tenderfx.operators.cleaning import parse_tenders
from tenderfx.operators.columns import union_by_name
from tenderfx.operators.conversion import RATE_COLUMN, usd_value
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.quotes import PRIMARY, get_latest_closes
from tenderfx.sources.batch_tables import UpsertTable
from tenderfx.sources.monthly_table import MonthlyTable
from tenderfx.sources.storage import materialize, scratch_scope
from tenderfx.streaming.sinks import StreamJob, start

CLOSE_KEY = ("ticker", "release_day")
TENDER_COLUMNS = (*CLOSE_KEY, "row_id", "currency", "amount")
TABLE_SCHEMA = (
    "ticker string, release_day date, row_id long, currency string, amount double, "
    f"{RATE_COLUMN} double, value_usd double"
)


def start_live_conversion(
    tenders: DataFrame,
    quotes: DataFrame,
    ticker_map: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Maintain a table of converted tenders that have a date, an amount and a primary ticker.

    A tender's rate and USD value are null until a valid closing rate is available.
    """
    spark = tenders.sparkSession
    closes = UpsertTable(spark, f"{folder}/closes", CLOSE_KEY, ["fetched_at"])
    table = MonthlyTable(
        spark, f"{folder}/table", TABLE_SCHEMA, ["row_id"], "release_day"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _apply_batch(batch, batch_id, closes, table)
        finally:
            batch.unpersist()

    writer = _union_streams(tenders, quotes, ticker_map).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(start(writer, folder, every), table.read)


def _union_streams(
    tenders: DataFrame, quotes: DataFrame, ticker_map: DataFrame
) -> DataFrame:
    """Union the tender and quote streams. Only tender rows have a non-null ``row_id``."""
    primary_tickers = ticker_map.where(col("ticker_role") == PRIMARY).select(
        "ticker", "currency"
    )
    parsed_tenders = parse_tenders(tenders).withColumn(
        "release_day", utc_day("released_at")
    )
    tender_rows = lookup_join(
        parsed_tenders, primary_tickers, ["currency"], "inner"
    ).select(*TENDER_COLUMNS)
    quote_rows = quotes.select("ticker", "quote_date", "fetched_at", "close_rate")
    return union_by_name(
        [tender_rows, lookup_join(quote_rows, primary_tickers, ["ticker"], "left_semi")]
    )


@scratch_scope()
def _apply_batch(
    batch: DataFrame, batch_id: int, closes: UpsertTable, table: MonthlyTable
) -> None:
    new_closes = get_latest_closes(batch.where(col("row_id").isNull()))
    new_closes = materialize(new_closes.withColumnRenamed("quote_date", "release_day"))
    closes.merge(batch_id, new_closes)
    valid_rate = when(is_positive_finite("close_rate"), col("close_rate"))
    rates = closes.read().select(*CLOSE_KEY, valid_rate.alias(RATE_COLUMN))

    new_tenders = lookup_join(batch.select(*TENDER_COLUMNS).dropna(), rates, CLOSE_KEY)
    revised_tenders = _apply_rate_revisions(
        table.read(table.months_of(new_closes), before=batch_id), rates
    )
    updates = new_tenders.unionByName(revised_tenders).withColumn(
        "value_usd", usd_value()
    )
    table.merge(batch_id, materialize(updates))


def _apply_rate_revisions(stored_tenders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the stored tenders whose rate has changed, updated with the new rate."""
    existing = stored_tenders.select(
        *TENDER_COLUMNS, col(RATE_COLUMN).alias("old_rate")
    )
    joined = lookup_join(existing, rates, CLOSE_KEY)
    return joined.where(~col(RATE_COLUMN).eqNullSafe(col("old_rate"))).drop("old_rate")

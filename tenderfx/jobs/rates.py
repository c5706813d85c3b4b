"""Build, publish and refresh the monthly rate table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenderfx.jobs.parallel import run_concurrently
from tenderfx.operators import panels
from tenderfx.operators.quotes import STUDY_PERIOD, Period, get_latest_closes
from tenderfx.operators.rate_series import upsert_monthly_rates, monthly_rates
from tenderfx.sources.batch_tables import BatchTable
from tenderfx.sources.rate_files import write_long_rates, write_wide_rates
from tenderfx.sources.storage import is_published, materialize
from tenderfx.sources.tables import write_table

log = logging.getLogger(__name__)


def rates_from_quotes(
    quotes: DataFrame,
    ticker_map: DataFrame,
    prefix: str,
    period: Period = STUDY_PERIOD,
    include_usd: bool = True,
) -> DataFrame:
    """Write monthly average rates from the quote log to ``<prefix>_wide`` and ``<prefix>_long``."""
    closes = get_latest_closes(quotes.where(period.covers()))
    return _write_rate_files(monthly_rates(closes, ticker_map, include_usd), prefix)


def rates_from_downloads(
    downloads: DataFrame,
    ticker_map: DataFrame,
    prefix: str,
    period: Period = STUDY_PERIOD,
    include_usd: bool = True,
) -> DataFrame:
    """Write monthly average rates from wide downloads; list invalid ones in ``<prefix>_errors``."""
    closes = extract_close_prices(downloads, f"{prefix}_errors").where(period.covers())
    rates = monthly_rates(
        panels.deduplicate_panel_closes(closes), ticker_map, include_usd
    )
    return _write_rate_files(rates, prefix)


def extract_close_prices(downloads: DataFrame, error_path: str) -> DataFrame:
    """The downloads' closes. A download with days but no close column is reported, not fatal."""
    n_errors = write_table(panels.find_invalid_downloads(downloads), error_path).count()
    if n_errors:
        log.warning(
            "%d downloads have days but no close column; see %s", n_errors, error_path
        )
    return panels.extract_closes(downloads)


def _write_rate_files(rates: DataFrame, prefix: str) -> DataFrame:
    rates = materialize(rates)
    run_concurrently(
        rates.sparkSession,
        lambda: write_wide_rates(rates, f"{prefix}_wide"),
        lambda: write_long_rates(rates, f"{prefix}_long"),
    )
    return rates


def rates_are_published(spark: SparkSession, prefix: str) -> bool:
    """Return True if both the wide and long rate files with this prefix were fully written."""
    return all(is_published(spark, f"{prefix}_{layout}") for layout in ("wide", "long"))


class RateHistory:
    """A versioned monthly rate table. All versions are retained; the latest committed is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = BatchTable(spark, folder)

    def read(self) -> DataFrame:
        """Return the current rates, with the ``action`` that the last refresh applied to each."""
        return self._versions.read(self._versions.batch_ids()[-1:])

    def start_from(self, initial_rates: DataFrame) -> None:
        """Write these rates as the first version, unless a version already exists."""
        if not self._versions.batch_ids():
            self._add_version(initial_rates.withColumn("action", lit("inserted")))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert into the current rates, write the result as a new version and return it."""
        return self._add_version(
            materialize(upsert_monthly_rates(self.read(), updates))
        )

    def _add_version(self, rates: DataFrame) -> DataFrame:
        duplicate = (
            rates.groupBy("currency", "month").count().where(col("count") > 1).first()
        )
        if duplicate:
            raise ValueError(
                f"several rates for {duplicate.currency} in {duplicate.month}"
            )
        return self._versions.write(
            max(self._versions.batch_ids(), default=-1) + 1, rates
        )

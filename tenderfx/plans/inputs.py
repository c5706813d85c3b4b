"""Input tables in a data directory, and the derived views shared by many queries."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderfx.operators.cleaning import parse_tenders, with_source
from tenderfx.operators.columns import rename_column
from tenderfx.operators.conversion import (
    convert_to_usd,
    select_and_convert,
    parse_and_convert_tenders,
)
from tenderfx.operators.cross_rates import build_usd_legs
from tenderfx.operators.filters import dropna_without_pushdown, filter_without_pushdown
from tenderfx.operators.quotes import STUDY_PERIOD, get_latest_closes
from tenderfx.operators.rate_series import monthly_rates
from tenderfx.operators.selection import FURNITURE
from tenderfx.sources.exports import EXPORT_SUFFIX, can_unpack_to, unpack_deliveries
from tenderfx.sources.storage import create_scratch_dir
from tenderfx.sources.tables import may_underutilize_cores, read_table, stream_table

log = logging.getLogger(__name__)

TEXT_TABLE_KEYS = {"tenders": "row_id", "tender_files": "file_id"}


@dataclass(frozen=True)
class Inputs:
    """Lazy access to a directory containing one ``<name>.parquet`` per table.

    Queries with CPU-intensive text processing set ``heavy`` to repartition the tenders and
    deliveries across all cores when their files are too small to be split. Large tables are never
    shuffled for this.
    """

    spark: SparkSession
    data_dir: str
    heavy: bool = False

    def table(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return self._dealt_out(read_table(self.spark, self.data_dir, name), name)

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a streaming DataFrame."""
        return self._dealt_out(stream_table(self.spark, self.data_dir, name), name)

    def _dealt_out(self, df: DataFrame, name: str) -> DataFrame:
        if not self.heavy or name not in TEXT_TABLE_KEYS:
            return df
        batch_df = read_table(self.spark, self.data_dir, name) if df.isStreaming else df
        if not may_underutilize_cores(batch_df):
            return df
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, TEXT_TABLE_KEYS[name]
        )

    @cached_property
    def tenders(self) -> DataFrame:
        """The combined tender releases, as unparsed strings."""
        return self.table("tenders")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The delivered files, with their full contents."""
        return self.table("tender_files")

    @cached_property
    def quotes(self) -> DataFrame:
        """The log of fetched daily FX bars."""
        return self.table("fx_quotes")

    @cached_property
    def downloads(self) -> DataFrame:
        """The quote downloads in wide format."""
        return self.table("quote_panels")

    @cached_property
    def legend(self) -> DataFrame:
        """The lookup table from publisher file to country."""
        return self.table("source_legend")

    @cached_property
    def ticker_map(self) -> DataFrame:
        """The lookup table from ticker to currency and role."""
        return self.table("ticker_map")

    @cached_property
    def rates(self) -> DataFrame:
        """The stored monthly rates."""
        return rename_column(self.table("monthly_rates"), "rate_month", "month")

    def restored_exports(
        self, suffixes: Sequence[str] = (EXPORT_SUFFIX,)
    ) -> str | DataFrame:
        """Unpack the deliveries and return the directory, or the table if tasks cannot write there."""
        export_dir = create_scratch_dir(self.spark, "exports")
        if not can_unpack_to(export_dir):
            log.warning(
                "tasks cannot write files to %s; reading the table instead", export_dir
            )
            return self.deliveries
        return unpack_deliveries(self.deliveries, export_dir, suffixes)

    def study_closes(self) -> DataFrame:
        """Return the latest version of each closing quote in the study period."""
        return get_latest_closes(self.quotes.where(STUDY_PERIOD.covers()))

    def fresh_rates(self) -> DataFrame:
        """Recompute the monthly rates for the study period from the quote log."""
        return monthly_rates(self.study_closes(), self.ticker_map)

    def legs(self) -> DataFrame:
        """Return the daily USD legs used to compute cross rates."""
        return build_usd_legs(self.quotes, self.ticker_map)

    def parsed(self) -> DataFrame:
        """Return all tenders with their parsed timestamp, month, currency and amount."""
        return parse_tenders(self.tenders)

    def cleaned(self) -> DataFrame:
        """Return all parsed tenders with their country."""
        return with_source(self.parsed(), self.legend)

    def converted(self) -> DataFrame:
        """Return all parsed tenders with their USD value, where available."""
        return convert_to_usd(self.parsed(), self.rates)

    def valued(self) -> DataFrame:
        """Return all converted tenders with their country."""
        return parse_and_convert_tenders(self.tenders, self.legend, self.rates)

    def spending(self) -> DataFrame:
        """Return the tenders with a positive USD value."""
        return filter_without_pushdown(self.valued(), col("value_usd") > 0)

    def all_furniture(self) -> DataFrame:
        """Return the furniture tenders with a non-null USD value, without applying value bounds."""
        return dropna_without_pushdown(
            self.valued().where(FURNITURE.matches()), ["value_usd"]
        )

    def furniture(self) -> DataFrame:
        """Return the furniture tenders with a USD value within the default bounds."""
        return select_and_convert(self.tenders, self.legend, self.rates)

"""Incrementally maintain a table of the latest release for each contracting process."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tenderfx.functions.dates import MICROS_PER_HOUR
from tenderfx.jobs.loads import split_by_arrival
from tenderfx.operators.cleaning import parse_tenders
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.processes import PROCESS_KEY, RELEASE_ORDER, has_process_id
from tenderfx.operators.ranking import latest_per_key
from tenderfx.sources.batch_tables import BatchTable, UpsertTable
from tenderfx.sources.storage import materialize, scratch_scope


class CurrentTenders:
    """Manage the ``current``, ``quarantine`` and ``ledger`` tables in a folder.

    Releases are ordered by release time rather than load time, so a late-arriving older release
    never overwrites a newer one, and reapplying a release is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._current = UpsertTable(
            spark, f"{folder}/current", PROCESS_KEY, RELEASE_ORDER
        )
        self._quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._ledger = BatchTable(spark, f"{folder}/ledger")

    def read(self) -> DataFrame:
        """Return the latest release for each process."""
        return self._current.read()

    def quarantine(self) -> DataFrame:
        """Return the rows from committed loads that have no process ID."""
        return self._quarantine.read(self._current.batch_ids()).dropDuplicates(
            ["row_id"]
        )

    def apply(self, load_id: int, tenders: DataFrame) -> None:
        """Upsert one load. Load IDs must increase, but the most recent load may be replayed."""
        self._quarantine.write(load_id, tenders.where(~has_process_id()))
        releases = parse_tenders(tenders.where(has_process_id())).select(
            *PROCESS_KEY, *RELEASE_ORDER, "tender_status", "amount", "currency"
        )
        self._current.merge(
            load_id, latest_per_key(releases, PROCESS_KEY, RELEASE_ORDER)
        )

    @scratch_scope()
    def catch_up(self, tenders: DataFrame, n_loads: int = 1) -> None:
        """Apply all rows not covered by a committed load, regardless of their ``loaded_at``.

        The ledger stores a row count and checksum per arrival hour for each load. If either has
        changed, the whole hour is reprocessed, which is safe because the upsert is idempotent.
        """
        hourly_stats = tenders.groupBy(_truncate_to_hour()).agg(
            count("*").alias("n_rows"), bit_xor(xxhash64("row_id")).alias("checksum")
        )
        has_prior_loads = bool(self._ledger.batch_ids())
        if has_prior_loads:
            hourly_stats = hourly_stats.join(
                self._ledger.read(), hourly_stats.columns, "left_anti"
            )
        pending_hours = materialize(hourly_stats)
        if has_prior_loads and pending_hours.isEmpty():
            return
        for load_hours in split_by_arrival(pending_hours, "hour", n_loads):
            load_id = max(self._current.batch_ids(), default=-1) + 1
            self.apply(load_id, _filter_by_hours(tenders, load_hours))
            self._ledger.write(load_id, load_hours)


def _truncate_to_hour() -> Column:
    micros = unix_micros("loaded_at")
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR))).alias("hour")


def _filter_by_hours(tenders: DataFrame, hours: DataFrame) -> DataFrame:
    min_micros, max_micros = hours.agg(
        unix_micros(F.min("hour")), unix_micros(F.max("hour"))
    ).first()
    # Unlike the join, a range predicate is pushed down to the scan and enables file skipping.
    start = lit(min_micros).cast("long")
    end = lit(max_micros).cast("long") + MICROS_PER_HOUR
    in_range_df = tenders.where(
        col("loaded_at").between(*map(timestamp_micros, (start, end)))
    )
    return lookup_join(
        in_range_df.select("*", _truncate_to_hour()), hours, ["hour"], "left_semi"
    ).drop("hour")

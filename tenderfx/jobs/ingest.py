"""Full and incremental ingestion of publishers' exports into a single unioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tenderfx.operators.cleaning import CURRENCY_COLUMNS, clean_tenders
from tenderfx.operators.joins import can_broadcast, lookup_join
from tenderfx.operators.stacking import (
    NULL_VALUES,
    parse_all_csv_columns,
    cast_numeric_columns,
)
from tenderfx.sources.batch_tables import BatchTable
from tenderfx.sources.exports import is_main_export, read_deliveries, read_exports
from tenderfx.sources.storage import materialize, publish_split, scratch_scope
from tenderfx.sources.tables import write_table

# Always part of the output schema, even if no CSV header contains them.
CORE_COLUMNS = (
    "x_link",
    "ocid",
    "release_date",
    "tender_title",
    "tender_description",
    "tender_value_amount",
    *CURRENCY_COLUMNS,
    "tender_numberoftenderers",
)


@scratch_scope()
def ingest_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    output: str,
    null_cells: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Ingest a folder of exports, or a table of deliveries, into ``<output>/tenders``.

    Returns the written table. Its schema is the union of all CSV headers, with every column a string
    except the link and the amount. Records with extra fields go to ``<output>/quarantine``.
    """
    records = parse_all_csv_columns(
        read_exports(spark, exports), CORE_COLUMNS, null_cells
    )
    return write_records(
        cast_numeric_columns(records), f"{output}/tenders", f"{output}/quarantine"
    )


def write_records(
    records: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write accepted and rejected records in a single pass, and return the accepted ones."""
    publish_split(
        records,
        col("rejected_record").isNotNull().cast("int"),
        [table_path, quarantine_path],
    )
    return records.sparkSession.read.schema(
        records.drop("rejected_record").schema
    ).parquet(table_path)


def write_clean_tenders(
    tenders: DataFrame, legend: DataFrame, output: str
) -> DataFrame:
    """Clean the ingested tenders, write them to ``<output>/clean_tenders`` and return that table."""
    return write_table(clean_tenders(tenders, legend), f"{output}/clean_tenders")


def filter_by_file_ids(deliveries: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Filter deliveries by ``file_id``, without shuffling the file contents if possible.

    If the ids are too large to broadcast, anti-join on the excluded ids instead. A large load is
    mostly new files, so few ids are excluded.
    """
    if can_broadcast(file_ids):
        return deliveries.join(broadcast(file_ids), "file_id", "left_semi")
    excluded_ids = deliveries.select("file_id").join(file_ids, "file_id", "left_anti")
    return lookup_join(deliveries, materialize(excluded_ids), ["file_id"], "left_anti")


class ExportLoader:
    """Incremental loader that appends each delivered export to the tenders table exactly once.

    Each run writes one batch to ``tenders``, ``quarantine`` and finally ``ledger``. The ledger write
    commits the batch, so an interrupted run is invisible and the next run reuses its batch id.
    """

    CONTENT_KEY = ("file_name", "digest")

    def __init__(self, spark: SparkSession, folder: str):
        self._tenders = BatchTable(spark, f"{folder}/tenders")
        self._quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._ledger = BatchTable(spark, f"{folder}/ledger")

    def tenders(self) -> DataFrame:
        """Return all loaded records, with the merged schema of all headers seen so far."""
        return self._tenders.read(self._ledger.batch_ids()).drop("rejected_record")

    def quarantine(self) -> DataFrame:
        """Return the records of loaded files that were rejected for having extra fields."""
        return self._quarantine.read(self._ledger.batch_ids())

    def ledger(self) -> DataFrame:
        """Return one row per file seen, with ``action`` ``loaded``, ``duplicate`` or ``ignored``."""
        return self._ledger.read()

    @scratch_scope()
    def load(self, deliveries: DataFrame) -> None:
        """Load the deliveries that are not in the ledger yet, skipping duplicate files."""
        batch_id = len(self._ledger.batch_ids())
        ledger = self.ledger() if batch_id else None
        if ledger is not None:
            unprocessed = deliveries.join(ledger, "file_id", "left_anti")
            (earliest_micros,) = unprocessed.agg(
                unix_micros(F.min("delivered_at"))
            ).first()
            if earliest_micros is None:
                return
            # This predicate lets the scans below skip the already loaded part of the archive.
            is_recent = col("delivered_at") >= timestamp_micros(lit(earliest_micros))
            deliveries = deliveries.where(is_recent)

        file_actions = materialize(self._decide(deliveries, ledger))
        ids_to_load = file_actions.where(col("action") == "loaded").select("file_id")
        records = parse_all_csv_columns(
            read_deliveries(filter_by_file_ids(deliveries, ids_to_load)), CORE_COLUMNS
        )
        accepted = write_records(
            cast_numeric_columns(records),
            self._tenders.folder(batch_id),
            self._quarantine.folder(batch_id),
        )

        counts = accepted.groupBy("file_id").agg(count("*").alias("n_added"))
        self._ledger.write(
            batch_id,
            file_actions.join(counts, "file_id", "left").fillna({"n_added": 0}),
        )

    def _decide(self, deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
        """Assign each new file an action, deduplicating by digest to avoid shuffling contents."""
        digest = when(is_main_export(), sha2("csv_text", 256)).alias("digest")
        new_files = materialize(
            deliveries.select("file_id", "file_name", "delivered_at", digest)
        )
        all_files = new_files.withColumn("is_new", lit(True))
        if ledger is not None:
            loaded_files = ledger.where(col("action") == "loaded").select(
                *new_files.columns
            )
            all_files = all_files.unionByName(
                loaded_files.withColumn("is_new", lit(False))
            )
            new_files = new_files.join(ledger, "file_id", "left_anti")
        first_id = min_by("file_id", struct("is_new", "delivered_at", "file_id"))
        originals = all_files.groupBy(*self.CONTENT_KEY).agg(first_id.alias("original"))

        action = (
            when(col("digest").isNull(), "ignored")
            .when(col("original") == col("file_id"), "loaded")
            .otherwise("duplicate")
        )
        return lookup_join(new_files, originals, self.CONTENT_KEY).select(
            *new_files.columns,
            action.alias("action"),
            nullif("original", "file_id").alias("duplicate_of"),
        )

"""Queries that ingest, audit and analyse the archived deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderfx.jobs.awards import LINKED_SUFFIXES, link_awards
from tenderfx.jobs.country_values import (
    analyse_exports,
    combine_report_tables,
    report_on_exports,
)
from tenderfx.jobs.ingest import CORE_COLUMNS, ExportLoader, ingest_exports
from tenderfx.jobs.loads import split_by_arrival
from tenderfx.jobs.parallel import run_concurrently
from tenderfx.operators.deliveries import audit_deliveries, detect_schema_drift
from tenderfx.plans.inputs import Inputs
from tenderfx.sources.rate_files import write_long_rates
from tenderfx.sources.storage import create_scratch_dir

N_LOADS = 3


def tender_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean USD value of furniture tenders per country from the raw exports.

    The archived deliveries and stored rates are first restored as the job's input files.
    """
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "export-values")
    return analyse_exports(
        spark, *_restore_files(inputs, scratch_dir), inputs.legend, scratch_dir
    )


def exports_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and combine all five report tables from the raw exports, with lenient date parsing."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "export-report")
    input_files = _restore_files(inputs, scratch_dir)
    return combine_report_tables(
        report_on_exports(
            spark, *input_files, inputs.legend, scratch_dir, lenient_dates=True
        )
    )


def _restore_files(inputs: Inputs, scratch_dir: str) -> tuple[str | DataFrame, str]:
    """Restore the job's input files and return the export source and long-format rate file path."""
    rates_path = f"{scratch_dir}/rates_long"
    export_source, _ = run_concurrently(
        inputs.spark,
        inputs.restored_exports,
        lambda: write_long_rates(inputs.rates, rates_path),
    )
    return export_source, rates_path


def awards_linked_to_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered award to its tender, with both values in USD.

    The archived award files and main exports are restored as CSV files and read back.
    """
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "awards")
    export_source = inputs.restored_exports(LINKED_SUFFIXES)
    linked_df = link_awards(
        inputs.deliveries, inputs.legend, inputs.rates, scratch_dir, files=export_source
    )
    return linked_df.withColumnRenamed("is_match", "is_furniture")


def tender_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all main exports into one table and return each record's source file and core columns."""
    export_source = Inputs(spark, data_dir).restored_exports()
    ingested_df = ingest_exports(
        spark, export_source, create_scratch_dir(spark, "ingest")
    )
    return ingested_df.select(
        "file_id", col("source_file").alias("source"), *CORE_COLUMNS
    )


def tender_files_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in incremental batches and return the ledger with each file's outcome."""
    loader = ExportLoader(spark, create_scratch_dir(spark, "incremental-load"))
    deliveries_df = Inputs(spark, data_dir, heavy=True).deliveries
    for batch_df in split_by_arrival(deliveries_df, "delivered_at", N_LOADS):
        loader.load(batch_df)
    return loader.ledger().select("file_id", "action", "duplicate_of", "n_added")


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's type, record counts and missing required columns."""
    return audit_deliveries(Inputs(spark, data_dir, heavy=True).deliveries)


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: when columns were added to or removed from each publisher's export."""
    return detect_schema_drift(Inputs(spark, data_dir).deliveries)

"""Individual stages of export ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tenderfx.jobs.ingest import CORE_COLUMNS, write_records
from tenderfx.operators import columns, stacking
from tenderfx.plans.inputs import Inputs
from tenderfx.sources import exports
from tenderfx.sources.storage import create_scratch_dir


def _read_valid_records(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read the valid records, replacing dots in column names with underscores to avoid SQL quoting."""
    records_df = stacking.parse_all_csv_columns(
        exports.read_exports(spark, source), CORE_COLUMNS
    )
    scratch_dir = create_scratch_dir(spark, "cells")
    valid_df = write_records(
        records_df, f"{scratch_dir}/cells", f"{scratch_dir}/quarantine"
    )
    new_to_old = {name.replace(".", "_"): name for name in valid_df.columns}
    return valid_df.withColumnsRenamed(
        {new_to_old[new]: new for new in new_to_old.keys() - set(valid_df.columns)}
    )


def scan_tender_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the main exports as strings, quarantining records with too many fields."""
    return _read_valid_records(spark, Inputs(spark, data_dir).restored_exports())


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported release's contracting process ID (``ocid``) with its source file name."""
    chunks_df = exports.read_deliveries(Inputs(spark, data_dir).deliveries)
    records_df = stacking.accepted(stacking.parse_csv_columns(chunks_df, ["ocid"]))
    return columns.rename_column(records_df, "source_file", "source")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing tenders and newly delivered records by name, keeping all columns of both."""
    inputs = Inputs(spark, data_dir, heavy=True)
    existing_df = Inputs(spark, data_dir).tenders
    return columns.union_by_name(
        [existing_df, _read_valid_records(spark, inputs.deliveries)]
    )

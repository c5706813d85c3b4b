"""Read and write Parquet tables and CSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderfx.operators.sizes import planned_bytes
from tenderfx.sources.storage import publish

# Standard CSV: quotes are escaped by doubling, and whitespace in fields is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Tables with a fixed schema. Schemas for tenders and rate sheets are inferred from their files.
SCHEMAS = {
    "tender_files": "file_id bigint, file_name string, delivered_at timestamp, csv_text string",
    "tender_labels": "row_id bigint, is_furniture boolean",
    "fx_quotes": (
        "ticker string, quote_date date, fetched_at timestamp, "
        "open_rate double, high_rate double, low_rate double, close_rate double"
    ),
    "quote_panels": (
        "download_id bigint, fetched_at timestamp, "
        "column_labels array<string>, column_tickers array<string>, "
        "day_rows array<struct<quote_date: date, cells: array<double>>>"
    ),
    "rate_requests": (
        "request_id bigint, base_currency string, dest_currency string, request_date string"
    ),
    "monthly_rates": "rate_month date, currency string, rate_units_per_usd double",
    "source_legend": "source_file string, country string",
    "ticker_map": "ticker string, currency string, ticker_role string",
    "search_keywords": "topic string, keyword string",
}

BYTES_PER_MICRO_BATCH = 64 * 1024**3
ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def may_underutilize_cores(table: DataFrame) -> bool:
    """Return True if a table has too few files and bytes to guarantee tasks for half the cores."""
    min_tasks = table.sparkSession.sparkContext.defaultParallelism / 2
    return (
        planned_bytes(table) < min_tasks * ROW_GROUP_BYTES
        and len(table.inputFiles()) < min_tasks
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish rows as a Parquet table and return a DataFrame that reads it."""
    publish(rows.sparkSession, rows.write.format("parquet"), path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed field."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns named by its header. Empty fields are null."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Publish rows as a directory of CSV files with headers. Nulls become empty fields."""
    publish(rows.sparkSession, rows.write.format("csv").options(**CSV_OPTIONS), path)

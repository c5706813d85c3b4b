"""Read and write the CSV files exchanged between the rate jobs and the tender analysis.

A monthly rate DataFrame always has the columns ``currency``, ``month`` and ``rate_units_per_usd``.
In the rate files, the ``month`` column is named ``date``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from tenderfx.operators.columns import rename_column
from tenderfx.operators.rate_layouts import long_to_wide, sort_rates
from tenderfx.sources.tables import CSV_OPTIONS, SCHEMAS, read_csv, write_csv

# Schemas of the long-format rate file and the request file.
LONG_RATE_SCHEMA = "date date, currency string, rate_units_per_usd double"
REQUEST_SCHEMA = "tender_value_currency string, month date"


def to_long_file_schema(rates: DataFrame) -> DataFrame:
    """Project a monthly rate table onto the long-format file schema."""
    return rates.select(col("month").alias("date"), "currency", "rate_units_per_usd")


def write_long_rates(rates: DataFrame, path: str) -> None:
    """Write rates in long format, with one row per currency and month, sorted in that order."""
    write_csv(to_long_file_schema(sort_rates(rates)), path)


def write_wide_rates(rates: DataFrame, path: str) -> None:
    """Write rates in wide format, sorted, with one row per month and one column per currency."""
    write_csv(rename_column(long_to_wide(rates), "month", "date").orderBy("date"), path)


def read_long_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a long-format rate file as a monthly rate table. Empty rates become null."""
    rates = read_csv(spark, path, LONG_RATE_SCHEMA).fillna({"currency": ""})
    return rename_column(rates, "date", "month")


def read_wide_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide-format rate file, taking the currency columns from its header."""
    currencies = spark.read.options(**CSV_OPTIONS).csv(path).columns[1:]
    rate_fields = [StructField(currency, DoubleType()) for currency in currencies]
    wide_rates = read_csv(
        spark, path, StructType([StructField("date", DateType()), *rate_fields])
    )
    return rename_column(wide_rates, "date", "month")


def write_requests(requests: DataFrame, path: str) -> None:
    """Write the (``currency``, ``month``) pairs that need a rate."""
    write_csv(
        requests.select(col("currency").alias("tender_value_currency"), "month"), path
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a request file. Currency is never null, so an empty field is read as an empty string."""
    requests = read_csv(spark, path, REQUEST_SCHEMA)
    return rename_column(requests, "tender_value_currency", "currency").fillna(
        {"currency": ""}
    )


def read_legend(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table that maps each publisher's file to its country."""
    return read_csv(spark, path, SCHEMAS["source_legend"])

"""Data quality checks on delivered files, run before their records are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    transform,
    when,
)

from tenderfx.functions import csv_text
from tenderfx.operators.ranking import with_lag
from tenderfx.sources.exports import is_main_export
from tenderfx.sources.storage import materialize

# Lowercase headers required by the value analysis.
REQUIRED_HEADERS = (
    "date",
    "planning_budget_amount_currency",
    "tender_description",
    "tender_minvalue_currency",
    "tender_title",
    "tender_value_amount",
    "tender_value_currency",
)


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each file's status, its total, short and overlong record counts, and missing columns.

    Each file is checked within a single row, so no shuffle is needed.
    """
    content = when(is_main_export(), col("csv_text"))
    field_counts = transform(
        csv_text.records(content), lambda record: array_size(csv_text.cells(record))
    )
    file_profiles = deliveries.select(
        "file_id",
        field_counts.alias("widths"),
        csv_text.header_names(lower(csv_text.extract_header_record(content))).alias(
            "names"
        ),
    )
    n_columns = array_size("names")

    def count_records(predicate) -> Column:
        return array_size(F.filter("widths", predicate)).cast("long")

    metrics = {
        "n_columns": n_columns,
        "n_records": array_size("widths").cast("long") - 1,
        "n_short": count_records(lambda n_fields: n_fields < n_columns),
        "n_surplus": count_records(lambda n_fields: n_fields > n_columns),
        "missing_columns": array_join(
            array_except(lit(list(REQUIRED_HEADERS)), "names"), ","
        ),
    }
    has_header = col("names").isNotNull()
    status = (
        when(has_header, "read")
        .when(col("widths").isNull(), "ignored")
        .otherwise("empty")
    )
    return file_profiles.select(
        "file_id",
        status.alias("status"),
        *[when(has_header, metric).alias(name) for name, metric in metrics.items()],
    )


def detect_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Return each export's columns added or removed since the previous export of the same name."""
    column_names = csv_text.header_names(csv_text.extract_header_record("csv_text"))
    headers = deliveries.where(is_main_export()).select(
        "file_id",
        "file_name",
        "delivered_at",
        array_distinct(column_names).alias("names"),
    )
    valid_headers = materialize(headers).where(col("names").isNotNull())
    with_previous = with_lag(
        valid_headers, ["file_name"], ["delivered_at", "file_id"], {"old": "names"}
    )

    changed_cols = concat(array_except("names", "old"), array_except("old", "names"))
    change_type = (
        when(col("old").isNull(), "first")
        .when(array_contains("names", col("column_name")), "added")
        .otherwise("removed")
    )
    changes = with_previous.withColumn(
        "column_name", explode(coalesce(changed_cols, "names"))
    )
    return changes.select(
        "file_id", "column_name", "file_name", change_type.alias("change")
    )

"""Union CSV exports with different schemas by parsing each record against its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from tenderfx.functions import csv_text
from tenderfx.functions.names import literal_map
from tenderfx.functions.text import fold_case
from tenderfx.operators.columns import conform_types
from tenderfx.operators.filters import explode_without_filter, filter_without_pushdown
from tenderfx.operators.sizes import collect_bounded

# Columns cast to numeric types; all others remain strings.
NUMERIC_COLUMNS = ("x_link", "tender_value_amount")

# Values parsed as null. Add the empty string to have blank currencies filled as well.
NULL_VALUES = ("NA",)

# Column names are the lowercased headers, except for these overrides.
RENAMED_HEADERS = {
    "_link": "x_link",
    "id": "release_id",
    "date": "release_date",
    "tag": "release_tag",
}

# Names reserved in the combined table. A conflicting header is renamed to export_<name>.
RESERVED_COLUMNS = (
    "file_id",
    "source",
    "source_file",
    "rejected_record",
    *RENAMED_HEADERS.values(),
)


def parse_csv_columns(
    chunks_df: DataFrame,
    column_names: Sequence[str],
    null_values: Sequence[str] = NULL_VALUES,
    with_others: bool = False,
) -> DataFrame:
    """Return one row per record, with its file, ``rejected_record`` and the requested string columns.

    A value is null if the file lacks the column or it is in ``null_values``; short records are
    padded with empty strings. ``rejected_record`` holds the raw text of a record with too many fields.
    ``with_others`` adds ``other_cells``, a map of the remaining columns in the record's header.
    """

    def get_field_value(position: Column) -> Column:
        raw_value = coalesce(get("cells", position.cast("int") - 1), lit(""))
        return when(
            (position > 0) & ~raw_value.isin(list(null_values)),
            csv_text.unescape(raw_value),
        )

    requested_names = lit(list(column_names)).cast("array<string>")
    indexed_df = _with_column_names(chunks_df).withColumns(
        {
            "positions": transform(
                requested_names, lambda name: array_position("columns", name)
            ),
            "width": array_size("columns"),
        }
    )
    records_df = (
        explode_without_filter(indexed_df, "records", "record")
        .withColumn("cells", csv_text.cells("record"))
        .withColumn("values", transform("positions", get_field_value))
    )
    other_names = array_except("columns", requested_names)
    other_cells = map_from_arrays(
        other_names,
        transform(
            other_names, lambda name: get_field_value(array_position("columns", name))
        ),
    )
    return records_df.select(
        "file_id",
        "source_file",
        when(array_size("cells") > col("width"), col("record")).alias(
            "rejected_record"
        ),
        *[get("values", i).alias(name) for i, name in enumerate(column_names)],
        *([other_cells.alias("other_cells")] if with_others else []),
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that have no more fields than their header."""
    return filter_without_pushdown(records_df, col("rejected_record").isNull()).drop(
        "rejected_record"
    )


def quarantined(records_df: DataFrame) -> DataFrame:
    """Return the raw text and source file of records with too many fields."""
    rejected_df = records_df.where(col("rejected_record").isNotNull())
    return rejected_df.select("file_id", "source_file", "rejected_record")


def parse_all_csv_columns(
    chunks_df: DataFrame,
    required_columns: Sequence[str] = (),
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Run ``parse_csv_columns`` for ``required_columns`` and every column found in any header.

    Column names are discovered in a separate pass over the headers only.
    """
    headers_df = _with_column_names(chunks_df.select("header").distinct())
    names_df = (
        explode_without_filter(headers_df, "columns", "name").select("name").distinct()
    )
    other_columns = sorted(
        {name for (name,) in collect_bounded(names_df, "columns")}
        - set(required_columns)
    )
    return parse_csv_columns(
        chunks_df, [*required_columns, *other_columns], null_values
    )


def cast_numeric_columns(records_df: DataFrame) -> DataFrame:
    """Cast the link and amount columns to numeric types; all other CSV columns remain strings."""
    return conform_types(records_df, NUMERIC_COLUMNS, ["file_id"])


def _with_column_names(df: DataFrame) -> DataFrame:
    """Parse ``header`` into ``columns``, suffixing empty or duplicate names with their position."""
    rename_map = literal_map(
        {name: f"export_{name}" for name in RESERVED_COLUMNS} | RENAMED_HEADERS
    )

    def deduplicate_name(name: Column, index: Column) -> Column:
        is_ambiguous = (name == "") | (array_position("columns", name) <= index)
        return when(is_ambiguous, concat_ws("_", name, index + 1)).otherwise(name)

    header_names = csv_text.header_names(fold_case("header"))
    mapped_names = transform(
        header_names, lambda name: coalesce(rename_map[name], name)
    )
    unique_names = transform("columns", deduplicate_name)
    # Deduplicate twice: in a header such as "a,a,a_2", the first pass creates a new collision.
    named_df = df.withColumn("columns", mapped_names).withColumn(
        "columns", unique_names
    )
    return named_df.withColumn("columns", unique_names)

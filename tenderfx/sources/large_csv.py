"""Read multiline CSV files that are too large for a single task.

Spark does not split multiline CSV, because a task that starts mid-file cannot tell whether it is
inside a quoted field. This module computes each block's record boundaries for both possible
initial quote states. It then resolves the actual state from one summary row per block and regroups
the lines into chunks aligned to record boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
)

from tenderfx.functions import csv_text
from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize

OUTSIDE, INSIDE = 0, 1
QUOTE_STATES = (OUTSIDE, INSIDE)
LINES_PER_PIECE = 1000
# Each record is assembled in a single task. A record above this size implies an unclosed quote.
MAX_RECORD_BYTES = 256 * 1024**2


def split_into_chunks(lines: DataFrame) -> DataFrame:
    """Group a scan of text lines into chunks of ``path``, ``header`` and complete ``records``."""
    scanned = materialize(_scan_blocks(lines))
    record_start = coalesce(col("start")[col("entry")], "carried_start")
    resolved = lookup_join(
        scanned, _resolve_block_start_states(scanned), ["path", "block"]
    )
    keyed_lines = resolved.withColumn("piece", _chunk_key(record_start))

    non_empty_lines = scanned.where(~col("line").isin("", "\r"))
    first_chunks = non_empty_lines.groupBy("path").agg(
        _chunk_key(F.min("place")).alias("piece")
    )
    headers = _concat_lines(
        lookup_join(keyed_lines, first_chunks, ["path", "piece"], "left_semi")
    ).select(
        "path",
        col("piece").alias("first_piece"),
        csv_text.extract_header_record("text").alias("header"),
    )
    has_header = col("piece").eqNullSafe(col("first_piece")).cast("int")
    return lookup_join(_concat_lines(keyed_lines), headers, ["path"]).select(
        "path", "header", csv_text.records("text", skip=has_header).alias("records")
    )


def _chunk_key(record_start: Column) -> Column:
    return record_start.withField(
        "number", floor(record_start["number"] / LINES_PER_PIECE)
    )


def _concat_lines(keyed_lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    # The scan already stripped the BOM. Prepend an empty line so a later U+FEFF is kept as data.
    text = concat_ws("\n", lit(""), sorted_lines, lit(""))
    return keyed_lines.groupBy("path", "piece").agg(text.alias("text"))


def _with_quote_state(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``state``: the quote state after each span (line or block), for both initial states.

    ``effect`` is the state transition of a single span. A span either preserves the state, toggles
    it, or resets it to a constant, so it is enough to count the toggles since the last reset.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("effect")[OUTSIDE]
    from_inside = col("effect")[INSIDE]
    reset_offset = when(from_outside == from_inside, from_outside - col("flips"))
    states = [
        pmod(coalesce("fixed", lit(initial_state)) + col("flips"), 2)
        for initial_state in QUOTE_STATES
    ]
    return (
        spans.withColumn(
            "flips", count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn("fixed", last(reset_offset, ignorenulls=True).over(running_window))
        .withColumn("state", array(*states).cast("array<int>"))
        .drop("effect", "flips", "fixed")
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's ending quote state and in-block record start, for both initial states."""
    block = col("_metadata.file_block_start").alias("block")
    transitions = [
        csv_text.ends_inside_quotes("value", state == INSIDE).cast("int")
        for state in QUOTE_STATES
    ]
    numbered_lines = lines.select(
        col("_metadata.file_path").alias("path"),
        block,
        struct(block, monotonically_increasing_id().alias("number")).alias("place"),
        col("value").alias("line"),
        array(*transitions).alias("effect"),
    )
    block_window = Window.partitionBy("path", "block").orderBy("place")
    return (
        _with_quote_state(numbered_lines, block_window)
        .withColumn(
            "before", coalesce(lag("state").over(block_window), lit(list(QUOTE_STATES)))
        )
        .withColumn(
            "start",
            array(*[_record_start(state, block_window) for state in QUOTE_STATES]),
        )
        .drop("before")
    )


def _record_start(initial_state: int, block_window: WindowSpec) -> Column:
    return F.max(when(col("before")[initial_state] == OUTSIDE, col("place"))).over(
        block_window
    )


def _resolve_block_start_states(scanned: DataFrame) -> DataFrame:
    """Resolve each block's actual initial quote state and the start of the record it continues."""
    blocks = scanned.groupBy("path", "block").agg(
        max_by("state", "place").alias("effect"),
        max_by("start", "place").alias("start"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    record_start = col("start")[col("entry")]
    # Block IDs are byte offsets, so this is the size of the preceding blocks with no new record.
    continuation_bytes = col("block") - F.max(
        when(record_start.isNotNull(), col("end"))
    ).over(preceding_window)
    unclosed_quote_error = raise_error(concat(lit("a quote is not closed in "), "path"))
    previous_start = F.max(record_start).over(preceding_window)
    carried_start = when(
        continuation_bytes > MAX_RECORD_BYTES, unclosed_quote_error
    ).otherwise(previous_start)
    return (
        _with_quote_state(blocks, file_window)
        .withColumn("entry", lag(col("state")[OUTSIDE], 1, OUTSIDE).over(file_window))
        .withColumn("end", lead("block").over(file_window))
        .withColumn("carried_start", carried_start)
        .select("path", "block", "entry", "carried_start")
    )

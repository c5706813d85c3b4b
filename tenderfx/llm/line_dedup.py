"""Cross-document line deduplication that avoids shuffling the line text.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by hash, document
and position, so the document that keeps a line comes first and a heavily skewed line (say, one in a
third of all documents) is spread over many tasks. Each task streams through its partition and
buffers only the first few rows of the two boundary hashes it may share with adjacent partitions.
The keep/drop decisions are joined back to the documents as compressed bitmaps.
"""

import zlib
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    octet_length,
    replace,
    row_number,
    size,
    when,
)
from xxhash import xxh3_128_digest

from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    persist_to_scratch,
    unwrap,
    valid_text,
)
from tenderfx.llm.ragged import RaggedArray, changes, concat_ranges, run_lengths
from tenderfx.llm.tasks import Batches, make_record_batch, map_batches, map_columns
from tenderfx.sources.storage import release_materialized

_HASH_COLUMNS = "high", "low"
_OCCURRENCES_SCHEMA = "high long, low long, key long, positions array<int>"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds and tie-breaking for line deduplication.

    A line of at least ``min_length`` code points that occurs in at least ``min_documents`` documents
    is kept in only one: the first in id order, or the last if ``last_keeps`` is set. Lines are
    compared after trimming ASCII whitespace and lowercasing ASCII letters.
    """

    min_length: int = 20
    min_documents: int = 3
    last_keeps: bool = True


def drop_shared_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    The document that keeps a line keeps every occurrence of it. A null or empty text counts as one
    empty line and is returned unchanged; a text with every line dropped becomes empty. Duplicate
    rows count as separate documents, and null ids sort last.

    Texts are never truncated, empty input gives an empty result, and other columns pass through
    unless an output column has the same name.
    """
    keyed_df = with_surrogate_key(documents)
    with_bitmaps = join_results(keyed_df, build_keep_bitmaps(keyed_df, rule))
    text = valid_text("row.text")
    bitmap = col("keep_bitmap")
    text_to_rewrite = when(bitmap.isNotNull(), text)
    deduped_text = map_columns(
        documents.sparkSession, _apply_bitmaps, "string", text_to_rewrite, bitmap
    )
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unwrap(
        with_bitmaps,
        text=coalesce(deduped_text, "row.text"),
        n_lines=(n_newlines + 1).cast("long"),
        n_dropped=coalesce("n_dropped", lit(0)).cast("long"),
    )


def build_keep_bitmaps(
    keyed_df: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``key``, ``n_dropped`` and ``keep_bitmap`` for each document with dropped lines.

    ``keyed_df`` is the output of ``with_surrogate_key``. Each bitmap has one bit per line up to the
    last dropped line and is DEFLATE-compressed; see ``decode_keep_bitmap``.
    """
    texts = keyed_df.select("key", valid_text("row.text").alias("text"))
    # Persist because range partitioning scans its input an extra time to sample the boundaries.
    occurrences = persist_to_scratch(
        map_batches(
            texts,
            lambda b: _extract_line_occurrences(b, rule.min_length),
            _OCCURRENCES_SCHEMA,
        )
    )
    keep_order = desc("key") if rule.last_keeps else asc("key")
    sort_columns = *_HASH_COLUMNS, keep_order
    sorted_df = occurrences.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    decision_schema = f"{_OCCURRENCES_SCHEMA}, is_decided boolean"
    decisions = persist_to_scratch(
        map_batches(
            sorted_df,
            lambda b: _scan_sorted_occurrences(b, rule.min_documents),
            decision_schema,
        )
    )

    # Each task emits at most ``min_documents`` undecided rows per hash, so these windows are small.
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    should_drop = (count("*").over(hash_window) >= rule.min_documents) & (
        row_number().over(hash_window.orderBy(keep_order)) > 1
    )
    boundary_decisions = decisions.where(~col("is_decided")).withColumn(
        "is_decided", should_drop
    )
    dropped_lines = (
        decisions.unionByName(boundary_decisions)
        .where("is_decided")
        .groupBy("key")
        .agg(flatten(collect_list("positions")).alias("positions"))
    )
    bitmap = map_columns(
        keyed_df.sparkSession, _make_bitmaps, "binary", col("positions")
    )
    bitmaps = persist_to_scratch(
        dropped_lines.select(
            "key", size("positions").alias("n_dropped"), bitmap.alias("keep_bitmap")
        )
    )
    release_materialized(occurrences, decisions)
    return bitmaps


def decode_keep_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress a keep bitmap into a boolean mask with one flag per line."""
    bits = zlib.decompress(bitmap, -zlib.MAX_WBITS).ljust(n_lines // 8 + 1, b"\xff")
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n_lines).astype(bool)


def _extract_line_occurrences(batches: Batches, min_length: int) -> Batches:
    """Yield one row per document and distinct eligible line, with positions in ascending order."""
    for batch in batches:
        lines_per_doc = pc.split_pattern(batch[1], "\n")
        lines = pc.ascii_lower(pc.ascii_trim_whitespace(lines_per_doc.flatten()))
        n_lines = lines_per_doc.value_lengths().to_numpy()
        eligible_idx = np.flatnonzero(pc.utf8_length(lines).to_numpy() >= min_length)
        digests = map(
            xxh3_128_digest, lines.take(eligible_idx).cast(pa.binary()).to_numpy(False)
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        # The sort is stable, so each document's occurrences of a line stay contiguous and in order.
        order = np.lexsort((low, high))
        high = high[order]
        low = low[order]
        eligible_idx = eligible_idx[order]
        keys = np.repeat(batch[0].to_numpy(), n_lines)[eligible_idx]
        is_first = changes(high, low, keys)
        positions = RaggedArray.of_lengths(
            concat_ranges(0, n_lines)[eligible_idx].astype(np.int32),
            run_lengths(is_first),
        )
        yield make_record_batch(
            high=high[is_first],
            low=low[is_first],
            key=keys[is_first],
            positions=positions.to_lists(),
        )


def _scan_sorted_occurrences(batches: Batches, min_documents: int) -> Batches:
    """Scan a sorted partition, yielding the rows to drop and the undecided rows at its boundaries."""

    def with_is_decided(rows: pa.RecordBatch, is_decided: bool) -> pa.RecordBatch:
        return rows.append_column("is_decided", pa.repeat(is_decided, len(rows)))

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        run_sizes = run_lengths(
            changes(*(rows[name].to_numpy() for name in _HASH_COLUMNS))
        )
        run_id = np.repeat(np.arange(len(run_sizes)), run_sizes)
        rank = concat_ranges(0, run_sizes)
        is_pending = ((run_id == 0) | (run_id == len(run_sizes) - 1)) & (
            rank < min_documents
        )
        yield with_is_decided(
            rows.filter(
                ~is_pending & (rank > 0) & (run_sizes[run_id] >= min_documents)
            ),
            True,
        )
        pending = [rows.filter(is_pending)]
    yield from (with_is_decided(rows, False) for rows in pending)


def _make_bitmaps(positions: pa.Array) -> pa.Array:
    def encode_bitmap(dropped_positions: np.ndarray) -> bytes:
        return zlib.compress(
            ~np.packbits(np.bincount(dropped_positions) > 0), wbits=-zlib.MAX_WBITS
        )

    return pa.array(map(encode_bitmap, RaggedArray.of_lists(positions)), pa.binary())


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_lines(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        return "\n".join(compress(lines, decode_keep_bitmap(bitmap, len(lines))))

    pairs = zip(texts.to_numpy(False), bitmaps.to_numpy(False))
    return pa.array(
        [bitmap and filter_lines(text, bitmap) for text, bitmap in pairs], pa.string()
    )

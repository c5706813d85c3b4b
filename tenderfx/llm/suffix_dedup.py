"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

1. Texts are parsed within their partitions. Only phrase fingerprints are sorted, roughly one per
   ``min_bytes / 4`` bytes. A phrase whose full context occurs earlier is immediately marked as a
   duplicate, and one whose trigger has no other context contains no duplicates. This resolves both
   unique and fully duplicated text.
2. The remaining phrases occur where duplicates begin, end or diverge. Their parse suffixes are
   range-partitioned and sorted by their raw bytes, producing the suffix array of the parse. Each
   batch is combined with the suffix array of its dictionary to obtain the corpus order, in which
   equal strings are adjacent.
3. Strings that may also occur in an adjacent batch are deduplicated by a 128-bit fingerprint.

Both sort keys end with the document key and position, so frequent triggers or passages can be split
across partitions instead of causing skew.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    least,
    length,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    raw_text,
    persist_to_scratch,
    persist_step,
    unwrap,
)
from tenderfx.llm.prefix_free_parse import PrefixFreeParser
from tenderfx.llm.ragged import (
    RaggedArray,
    changes,
    slice_by_weight,
    concat_ranges,
    run_lengths,
)
from tenderfx.llm.tasks import (
    Batches,
    make_record_batch,
    iter_keyed_slices,
    map_batches,
    map_columns,
)

MIN_REPEAT_BYTES = 100
CONTEXTS_PER_BATCH = 10_000

_POSITION_SCHEMA = "key long, start int, lead int"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never span documents and are matched against the original input. Adds ``removed``,
    the maximal removed byte ranges, and ``kept``, the remaining bytes. ``kept`` is binary because a
    range may end inside a multi-byte character. Both are empty for null or empty texts. Among
    duplicate rows only the first keeps its text, and null ids sort last.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """
    spark = documents.sparkSession
    keyed_df = with_surrogate_key(documents)
    parser = PrefixFreeParser(min_bytes)
    text = raw_text("row.text")
    texts = keyed_df.select("key", text.alias("text"))
    spans_df = persist_step(spark, lambda: _find_duplicate_spans(texts, parser))

    joined_df = join_results(keyed_df, spans_df).withColumn("n_bytes", length(text))
    affected_text = when(col("spans").isNotNull(), text)
    deduped_text = map_columns(
        spark, _remove_spans, "binary", affected_text, col("spans")
    )
    clipped_spans = transform(
        "spans", lambda s: s.withField("stop", least(s.stop, "n_bytes"))
    )
    removed_spans = coalesce(clipped_spans, array().cast(_SPANS_SCHEMA))
    return unwrap(joined_df, removed=removed_spans, kept=coalesce(deduped_text, text))


def _find_duplicate_spans(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the merged spans of each text with duplicates; the last may extend past the text's end."""
    phrases_df = map_batches(
        texts,
        partial(_fingerprint_phrases, parser),
        f"trigger long, context long, {_POSITION_SCHEMA}",
    )
    sorted_df = _range_partition_and_sort(
        phrases_df, "trigger", "context", "key", "start"
    )
    candidates_df = persist_to_scratch(
        map_batches(
            sorted_df, _prefilter_contexts, f"{_POSITION_SCHEMA}, is_copy boolean"
        )
    )
    stop = col("start") + col("lead") + parser.min_bytes
    duplicates_df = candidates_df.where("is_copy").select(
        "key", "start", stop.alias("stop")
    )

    spans_df = duplicates_df.union(
        _find_spans_at_branches(texts, candidates_df.where("not is_copy"), parser)
    )
    grouped_df = spans_df.groupBy("key").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    merged_spans = map_columns(
        texts.sparkSession, _merge_spans, _SPANS_SCHEMA, col("spans")
    )
    return grouped_df.select("key", merged_spans.alias("spans"))


def _find_spans_at_branches(
    texts: DataFrame, branches_df: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    positions_df = branches_df.groupBy("key").agg(
        collect_list(struct("start", "lead")).alias("places")
    )
    # Compress the positions so they can be broadcast; plain lists would force a shuffle of the texts.
    packed = map_columns(
        texts.sparkSession, _compress_positions, "binary", col("places")
    )
    contexts_df = map_batches(
        join_results(texts, positions_df.withColumn("places", packed), "inner"),
        partial(_fetch_contexts, parser),
        "tail binary, head binary, key long, start int",
    )
    sorted_df = _range_partition_and_sort(
        persist_to_scratch(contexts_df), "tail", "key", "start"
    )
    matches_schema = "key long, start int, stop int, border_string binary"
    matches_df = persist_to_scratch(
        map_batches(sorted_df, partial(_find_repeats, parser), matches_schema)
    )

    # Each batch emits a boundary string only once, no matter how often it occurs in that batch.
    row_number = F.row_number().over(
        Window.partitionBy("border_string").orderBy("key", "start")
    )
    is_resolved = col("border_string").isNull()
    cross_batch_df = (
        matches_df.where(~is_resolved)
        .withColumn("n", row_number)
        .where("n > 1")
        .drop("n")
    )
    return matches_df.where(is_resolved).union(cross_batch_df).drop("border_string")


def _range_partition_and_sort(df: DataFrame, *sort_keys: str) -> DataFrame:
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _compute_fingerprints(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    digests = [
        xxh3_64_digest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _fingerprint_phrases(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for keys, values in iter_keyed_slices(batches):
        texts = RaggedArray.of_bytes(values)
        data = texts.values.tobytes()
        phrases = parser.phrases(texts)
        yield make_record_batch(
            trigger=_compute_fingerprints(
                data, phrases.trigger, phrases.trigger + parser.trigger_bytes
            ),
            context=_compute_fingerprints(data, phrases.start, phrases.stop),
            key=keys[phrases.text],
            start=(phrases.start - texts.offsets[phrases.text]).astype(np.int32),
            lead=(phrases.trigger - phrases.start).astype(np.int32),
        )


def _prefilter_contexts(batches: Batches) -> Batches:
    """Keep duplicate contexts, plus first occurrences whose trigger may have another context."""
    for batch in batches:
        trigger = batch["trigger"].to_numpy()
        context = batch["context"].to_numpy()
        group_ids = np.cumsum(changes(trigger)) - 1
        is_first = changes(trigger, context)
        may_branch = np.bincount(group_ids[is_first]) > 1
        may_branch[[0, -1]] = True
        positions = batch.select(["key", "start", "lead"])
        yield positions.append_column("is_copy", pa.array(~is_first)).filter(
            ~is_first | may_branch[group_ids]
        )


def _compress_positions(lists: pa.Array) -> pa.Array:
    """Delta-encode and zlib-compress each text's ``(start, lead)`` positions."""

    def compress(positions: np.ndarray) -> bytes:
        deltas = np.diff(
            positions[np.argsort(positions[:, 0])], axis=0, prepend=np.int32(0)
        )
        return zlib.compress(deltas.tobytes())

    all_positions = np.column_stack(lists.flatten().flatten())
    return pa.array(
        map(compress, RaggedArray.of_lengths(all_positions, lists.value_lengths())),
        pa.binary(),
    )


def _decompress_positions(packed: bytes) -> np.ndarray:
    deltas = np.frombuffer(zlib.decompress(packed), np.int32).reshape(-1, 2)
    return np.cumsum(deltas, axis=0, dtype=np.int32)


def _fetch_contexts(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for batch in batches:
        positions_by_text = list(
            map(_decompress_positions, batch["places"].to_pylist())
        )
        texts = RaggedArray.of_bytes(batch["text"])
        positions = np.concatenate(positions_by_text)
        text_indices = np.repeat(
            np.arange(len(batch)), list(map(len, positions_by_text))
        )
        for chunk in slice_by_weight(np.ones(len(positions), int), CONTEXTS_PER_BATCH):
            text_index, (start, lead) = text_indices[chunk], positions[chunk].T
            trigger = texts.offsets[text_index] + start + lead
            n_tail = np.minimum(
                parser.min_bytes, texts.offsets[text_index + 1] - trigger
            )
            yield make_record_batch(
                tail=RaggedArray.of_lengths(
                    texts.values[concat_ranges(trigger, n_tail)], n_tail
                ).to_bytes(),
                head=RaggedArray.of_lengths(
                    texts.values[concat_ranges(trigger - lead, lead)], lead
                ).to_bytes(),
                key=batch["key"].take(text_index),
                start=start,
            )


def _find_repeats(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Yield each batch's duplicate spans and the first occurrences of its boundary strings."""

    def make_span_batch(
        batch, rows, first_lead, last_lead, boundary_hashes
    ) -> pa.RecordBatch:
        trigger = (
            batch["start"].to_numpy() + RaggedArray.of_bytes(batch["head"]).lengths
        )[rows]
        return make_record_batch(
            key=batch["key"].take(rows),
            start=(trigger - first_lead).astype(np.int32),
            stop=(trigger - last_lead + parser.min_bytes).astype(np.int32),
            border_string=pa.array(boundary_hashes, pa.binary()),
        )

    for batch in batches:
        heads, tails = batch["head"].to_pylist(), batch["tail"].to_pylist()
        row, lead, is_group_start, at_boundary = parser.corpus_order(
            RaggedArray.of_bytes(batch["head"]), RaggedArray.of_bytes(batch["tail"])
        )
        ranks = np.argsort(
            np.lexsort((batch["start"].to_numpy(), batch["key"].to_numpy()))
        )[row]
        groups = RaggedArray.of_lengths(ranks, run_lengths(is_group_start))
        is_duplicate = ranks > np.repeat(
            groups.reduce(np.minimum, ranks), groups.lengths
        )

        # All duplicate substrings of a phrase overlap, so they form a single span.
        first_lead, last_lead = np.full(len(batch), -1), np.full(
            len(batch), parser.max_gap
        )
        np.maximum.at(first_lead, row[is_duplicate], lead[is_duplicate])
        np.minimum.at(last_lead, row[is_duplicate], lead[is_duplicate])
        matched = np.flatnonzero(first_lead >= 0)
        yield make_span_batch(
            batch,
            matched,
            first_lead[matched],
            last_lead[matched],
            [None] * len(matched),
        )

        row, lead = row[at_boundary & ~is_duplicate], lead[at_boundary & ~is_duplicate]
        boundary_strings = (
            heads[r][len(heads[r]) - n :] + tails[r][: parser.min_bytes - n]
            for r, n in zip(row.tolist(), lead.tolist())
        )
        yield make_span_batch(
            batch, row, lead, lead, list(map(xxh3_128_digest, boundary_strings))
        )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans within each list."""
    # Store the list index in the high bits so that all lists can be sorted and merged at once.
    base = lists.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, stops = (
        np.sort(base + field.to_numpy()) for field in lists.flatten().flatten()
    )
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    spans = make_record_batch(
        start=starts.astype(np.int32), stop=stops.astype(np.int32)
    ).to_struct_array()
    offsets = np.searchsorted(starts >> 32, np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        keep_starts = [0, *(span["stop"] for span in spans)]
        keep_stops = [*(span["start"] for span in spans), len(text)]
        return b"".join(
            text[start:stop] for start, stop in zip(keep_starts, keep_stops)
        )

    pairs = zip(texts.to_numpy(zero_copy_only=False), span_lists.to_pylist())
    return pa.array(
        [spans and remove_from_text(text, spans) for text, spans in pairs], pa.binary()
    )

"""Count co-occurrences of words and topics between titles and descriptions.

Texts are packed once into blocks of bounded size. When word labels change, each block receives
only the labels of its own words, so no task needs the full vocabulary. This also avoids shuffling
individual word occurrences and the many pairs that co-occur only by chance.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tenderfx.operators.joins import lookup_join

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MENTIONS_PER_BLOCK = 500_000
BLOCKS_PER_FILE = 8
PAIRS_PER_SLICE = 500_000
# A word is used as a partitioning key only if its texts make up at most this fraction of a block.
RARE_SHARE = 0.02

# Values of the ``kind`` column: whether a count's subject is a word or a topic.
WORD, TOPIC = range(2)

_PACKED_COLUMNS = ["lengths", "places"]


def pack_texts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pack texts into one row per ``block``, dictionary-encoded against its distinct ``words``.

    Texts with the same rarest word are co-located, so that word's pairs can be evaluated locally.
    """
    word_count = size("_title") + size("_further")
    n_texts, n_occurrences = texts.agg(count("*"), F.sum(word_count)).first()
    n_blocks = ceil((n_occurrences or 1) / MENTIONS_PER_BLOCK)
    n_files = max(
        n_blocks // BLOCKS_PER_FILE, texts.sparkSession.sparkContext.defaultParallelism
    )

    word_counts_df = vocabulary.select(
        "word", expr("n_titles + n_descriptions").alias("uses")
    )
    common_words_df = word_counts_df.where(
        col("uses") > RARE_SHARE * n_texts / n_blocks
    ).select("word")
    occurrences_df = texts.select(
        "text", explode(concat("_title", "_further")).alias("word")
    )
    rarest_words_df = (
        lookup_join(occurrences_df, common_words_df, ["word"], "left_anti")
        .join(word_counts_df.hint("merge"), "word")
        .groupBy("text")
        .agg(F.min(struct("uses", "word")).word.alias("rarest"))
    )
    block_id = pmod(
        xxhash64(coalesce("rarest", col("text").cast("string"))), lit(n_blocks)
    )
    return (
        texts.join(rarest_words_df.hint("merge"), "text", "left")
        .select(block_id.alias("block"), "_title", "_further")
        .repartition(min(n_files, n_blocks), "block")
        .groupBy("block")
        .applyInArrow(
            _pack_block,
            "block long, words array<string>, lengths binary, places binary",
        )
    )


def count_topic_occurrences(
    blocks_df: DataFrame, block_words_df: DataFrame
) -> DataFrame:
    """For each ``label``, count the titles and descriptions that contain any of its words.

    ``block_words_df`` maps each (``block``, ``place``) to a ``label``. Unmapped words are ignored.
    """
    schema = "label long, topic_titles long, topic_descriptions long"
    return (
        _map_blocks(
            blocks_df,
            block_words_df.select("block", "place", "label"),
            _count_topics,
            schema,
        )
        .groupBy("label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("topic_titles", "topic_descriptions")
            )
        )
    )


def co_occurrences(
    blocks_df: DataFrame,
    block_words_df: DataFrame,
    n_texts: int,
    min_evidence: float,
    of_topics: bool,
) -> DataFrame:
    """Count texts with a ``subject`` in the title and a ``candidate`` topic in the description,
    or vice versa.

    Subjects are words and, if ``of_topics`` is set, topics whose label is at most the candidate's.
    A topic counts once per text, so a long boilerplate phrase weighs no more than a single word.
    ``block_words_df`` must also include per-word totals and those from ``count_topic_occurrences``.

    Counts are exact for pairs that co-occur often enough for their log-likelihood ratio to reach
    ``min_evidence``. Other pairs may be missing or undercounted.
    """
    count_fn = partial(_count_pairs, n_texts, min_evidence, of_topics)
    schema = "kind long, subject long, candidate long, observed long"
    return (
        _map_blocks(blocks_df, block_words_df, count_fn, schema)
        .groupBy("kind", "subject", "candidate")
        .agg(F.sum("observed").alias("observed"))
    )


def _map_blocks(
    blocks_df: DataFrame,
    block_words_df: DataFrame,
    count_fn: Callable[..., Iterator],
    schema: str,
) -> DataFrame:
    """Call ``count_fn`` per block with its word table and each occurrence's side and word row.

    A side is the index of a text field: ``2n`` for the title of text ``n`` and ``2n + 1`` for its
    description.
    """

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        texts = block.select(_PACKED_COLUMNS).drop_null()
        words = block.drop_columns(_PACKED_COLUMNS).drop_null()
        lengths, word_idx = (
            np.frombuffer(column[0].as_py(), "<i4") for column in texts.columns
        )
        sides = np.repeat(np.arange(len(lengths)), lengths)
        rows = np.full(word_idx.max() + 1, -1)
        rows[words["place"].to_numpy()] = np.arange(len(words))
        rows = rows[word_idx]
        columns = {name: words[name].to_numpy() for name in words.column_names}
        yield from count_fn(columns, sides[rows >= 0], rows[rows >= 0])

    # Use union + groupBy because, unlike cogroup, it can stream its output in batches.
    combined_df = blocks_df.select("block", *_PACKED_COLUMNS).unionByName(
        block_words_df, allowMissingColumns=True
    )
    return combined_df.groupBy("block").applyInArrow(process_block, schema)


def _pack_block(texts: pa.Table) -> pa.Table:
    sides = pa.concat_arrays(texts["_title"].chunks + texts["_further"].chunks)
    sides = sides.take(np.arange(len(sides)).reshape(2, -1).T.ravel())
    encoded_words = sides.flatten().dictionary_encode()
    return pa.table(
        {
            "block": texts["block"][:1],
            "words": pa.ListArray.from_arrays(
                [0, len(encoded_words.dictionary)], encoded_words.dictionary
            ),
            "lengths": [np.asarray(sides.value_lengths(), "<i4").tobytes()],
            "places": [np.asarray(encoded_words.indices, "<i4").tobytes()],
        }
    )


def _count_distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two parallel index arrays, with their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_by_side(sides: np.ndarray, item_idx: np.ndarray, n_items: int) -> np.ndarray:
    """Return a ``(2, n_items)`` array of each item's title (row 0) and description counts."""
    return (
        np.bincount(2 * item_idx + (sides & 1), minlength=2 * n_items).reshape(-1, 2).T
    )


def _count_topics(
    words: dict[str, np.ndarray], sides: np.ndarray, rows: np.ndarray
) -> Iterator[pa.RecordBatch]:
    labels, word_to_topic = np.unique(words["label"], return_inverse=True)
    topic_sides, topics, _ = _count_distinct_pairs(sides, word_to_topic[rows])
    totals = _count_by_side(topic_sides, topics, len(labels))
    yield pa.record_batch(
        [labels, *totals], ["label", "topic_titles", "topic_descriptions"]
    )


def _count_pairs(
    n_texts: int,
    min_evidence: float,
    of_topics: bool,
    words: dict[str, np.ndarray],
    sides: np.ndarray,
    rows: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    labels, first_idx, word_to_topic = np.unique(
        words["label"], return_index=True, return_inverse=True
    )
    topic_sides, topics, _ = _count_distinct_pairs(sides, word_to_topic[rows])
    word_totals = np.stack([words["n_titles"], words["n_descriptions"]])
    topic_totals = np.stack(
        [words["topic_titles"][first_idx], words["topic_descriptions"][first_idx]]
    )
    # Swap the rows because titles are paired with descriptions and vice versa.
    topic_probs = topic_totals[::-1] / n_texts
    topic_remaining = (topic_totals - _count_by_side(topic_sides, topics, len(labels)))[
        ::-1
    ]

    subject_groups = [(WORD, words["subject"], word_totals, sides, rows)]
    if of_topics:
        subject_groups.append((TOPIC, labels, topic_totals, topic_sides, topics))
    for kind, subject_ids, subject_totals, subject_sides, subjects in subject_groups:
        subject_remaining = subject_totals - _count_by_side(
            subject_sides, subjects, len(subject_ids)
        )
        for subject, topic, observed in _count_co_occurrences(
            subject_sides, subjects, topic_sides, topics
        ):
            # The log-likelihood ratio increases with the count, so prune pairs that miss the
            # threshold even with the maximum possible number of co-occurrences in other blocks.
            upper_bound = observed + np.minimum(
                subject_remaining[:, subject], topic_remaining[:, topic]
            ).sum(0)
            keep_mask = _may_reach_evidence(
                min_evidence,
                upper_bound,
                subject_totals[:, subject],
                topic_probs[:, topic],
            )
            if kind == TOPIC:
                keep_mask &= subject <= topic
            columns = [
                np.full(len(keep_mask), kind),
                subject_ids[subject],
                labels[topic],
                observed,
            ]
            yield pa.record_batch(
                columns, ["kind", "subject", "candidate", "observed"]
            ).filter(keep_mask)


def _count_co_occurrences(
    sides: np.ndarray, subjects: np.ndarray, topic_sides: np.ndarray, topics: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count subject-topic pairs on opposite sides of a text, batching subjects to bound memory."""
    subjects, opposite_sides, _ = _count_distinct_pairs(subjects, sides ^ 1)
    topics_per_side = np.bincount(
        topic_sides, minlength=opposite_sides.max(initial=0) + 1
    )
    starts = (topics_per_side.cumsum() - topics_per_side)[opposite_sides]
    sizes = topics_per_side[opposite_sides]
    pair_offsets = np.r_[0, sizes.cumsum()]
    split_points = (
        np.searchsorted(
            pair_offsets, np.arange(0, pair_offsets[-1], PAIRS_PER_SLICE), "right"
        )
        - 1
    )
    slice_starts = np.unique(np.searchsorted(subjects, subjects[split_points]))
    for low, high in zip(slice_starts, [*slice_starts[1:], len(subjects)]):
        shifts = np.repeat(starts[low:high] - pair_offsets[low:high], sizes[low:high])
        paired_topics = topics[
            np.arange(pair_offsets[low], pair_offsets[high]) + shifts
        ]
        yield _count_distinct_pairs(
            np.repeat(subjects[low:high], sizes[low:high]), paired_topics
        )


def _may_reach_evidence(
    min_evidence: float,
    observed: np.ndarray,
    trials: np.ndarray,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Return a mask of above-expected counts whose log-likelihood ratio may reach the threshold.

    ``min_evidence`` is relaxed slightly so that rounding error cannot exclude a qualifying pair.
    """
    n_trials = trials.sum(0)
    expected = (trials * probabilities).sum(0)
    n_failures = n_trials - observed
    with np.errstate(divide="ignore", invalid="ignore"):
        failure_term = np.where(
            n_failures > 0, n_failures * np.log(n_failures / (n_trials - expected)), 0
        )
    log_likelihood_ratio = observed * np.log(observed / expected) + failure_term
    return (observed > expected) & (log_likelihood_ratio >= 0.99 * min_evidence)

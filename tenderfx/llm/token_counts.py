"""Token counting for byte-level BPE using vectorized, rank-ordered merges.

The distinct pre-tokens of a batch are stored in one ragged array. Each iteration merges the
lowest-ranked pair of every pre-token in the same array operations, and drops pre-tokens with no
mergeable pair from the active set. The remaining symbols are the tokens. No shuffle is required.

A pre-token needs roughly one iteration per byte, so it is first split between any two bytes that no
merge can join. This does not change the tokens and keeps texts without spaces fast.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenderfx.llm.frames import extend, valid_text
from tenderfx.llm.pre_tokens import pre_tokenize
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.tasks import map_in_slices, read_model_file, make_struct_array

# Sentinel ranks for pairs that cannot be merged and pairs that have not been looked up yet.
NO_MERGE = np.iinfo(np.uint32).max
UNKNOWN = NO_MERGE - 1
# Use large slices because each distinct pre-token is merged once per slice.
SLICE_BYTES = 4 * 1024**2


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns using a byte-level BPE tokenizer's JSON file.

    BOS/EOS tokens are not added, and each special token in a text counts as one token. Null and
    empty texts have zero tokens. Rows are processed independently, so document ids and duplicate
    rows have no effect. Other tokenizer types raise ``ValueError``.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """
    spark = documents.sparkSession
    definition = read_model_file(spark, tokenizer_path)
    _load_token_counter(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def count(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return make_struct_array(
            n_bytes=n_bytes,
            n_tokens=_load_token_counter(broadcast_definition.value).count(texts),
        )

    schema = "n_bytes long, n_tokens long"
    counts = map_in_slices(spark, valid_text("text"), count, schema, SLICE_BYTES)
    return extend(documents, counts)


def _build_byte_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, others to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or further options is supported"
        )


class TokenCounter:
    """BPE token counter backed by a merge table that supports vectorized lookups."""

    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        vocab = definition["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in _build_byte_to_unicode()])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])
        char_to_byte = {
            char: byte for byte, char in enumerate(_build_byte_to_unicode())
        }
        self._never_joined = np.ones((256, 256), bool)
        for left, right in merges:
            self._never_joined[char_to_byte[left[-1]], char_to_byte[right[0]]] = False
        special_tokens = sorted(
            (t["content"] for t in definition["added_tokens"]), key=len, reverse=True
        )
        self._specials = "|".join(map(re.escape, special_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._specials:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._specials)
        n_parts = parts.value_lengths().to_numpy()
        counts = RaggedArray.of_lengths(self._count_ordinary(parts.flatten()), n_parts)
        return counts.reduce(np.add, counts.values) + n_parts - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        text_bytes = RaggedArray.of_bytes(texts)
        pre_tokens = pre_tokenize(text_bytes)
        dict_encoded = pre_tokens.to_bytes().dictionary_encode()
        distinct = RaggedArray.of_bytes(dict_encoded.dictionary)
        segments = self._mergeable_stretches(distinct)
        counts = _sum_per_row(self._surviving(segments), segments, distinct)
        return _sum_per_row(
            counts[dict_encoded.indices.to_numpy()], pre_tokens, text_bytes
        )

    def _mergeable_stretches(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Split pre-tokens into segments between any two bytes that no merge can join."""
        data = pre_tokens.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_boundary[pre_tokens.offsets] = True
        return RaggedArray(data, np.flatnonzero(is_boundary))

    def _surviving(self, segments: RaggedArray) -> np.ndarray:
        """Return the number of symbols left in each segment after applying all BPE merges."""
        symbols = self._byte_ids[segments.values]
        lengths = segments.lengths
        counts = lengths.copy()
        active_rows = np.arange(len(segments))
        ranks = np.full(len(symbols), UNKNOWN, np.uint32)
        while len(active_rows):
            stops = np.cumsum(lengths)
            starts = stops - lengths
            ranks[stops - 1] = NO_MERGE
            unranked = np.flatnonzero(ranks == UNKNOWN)
            ranks[unranked] = self._pairs.get_indexer(
                symbols[unranked] << 32 | symbols[unranked + 1]
            )
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[positions] = self._merged_ids[ranks[positions]]
            ranks[positions - 1] = ranks[positions] = UNKNOWN
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_rows = active_rows[can_merge]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            counts[active_rows] = lengths
        return counts


def _sum_per_row(
    counts: np.ndarray, segments: RaggedArray, parents: RaggedArray
) -> np.ndarray:
    """Sum per-segment counts by the parent row that each segment was split from."""
    return RaggedArray(
        counts, np.searchsorted(segments.offsets, parents.offsets)
    ).reduce(np.add, counts)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive positions (as in ``aaaa``)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


@lru_cache(maxsize=1)
def _load_token_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(json.loads(definition))

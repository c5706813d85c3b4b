"""Language-independent, document-level text statistics used as features by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tenderfx.llm.frames import valid_text
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.tasks import map_in_slices, make_struct_array
from tenderfx.llm.words import WHITE_SPACE, shingles, tokenize_whitespace

STATISTICS = (
    "n_words",
    "mean_word_length",
    "mean_line_words",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "pauses_per_word",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# UTF-8 byte classes. Each non-ASCII character is counted once, as a lowercase letter.
_BYTE_CLASSES = {
    "small": bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": WHITE_SPACE,
    "stop": b".!?",
    "pause": b",;:-'\"()",
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": bytes(range(0x80)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)


def text_statistics(spark: SparkSession, column: str = "text") -> Column:
    """Return a struct column of ``STATISTICS``; all fields are 0 for null or empty texts."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return map_in_slices(spark, valid_text(column), statistics_of, schema)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    distinct, _ = items.tally()
    return _safe_ratio(items.lengths - distinct.lengths, items.lengths)


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data = RaggedArray.of_bytes(texts)
    class_ids = np.frombuffer(
        data.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    rows = RaggedArray(class_ids, data.offsets)
    counts = np.array([np.bincount(row, minlength=len(_BYTE_CLASSES)) for row in rows])
    return dict(zip(_BYTE_CLASSES, counts.T))


def _encode_non_blank_lines(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode the non-blank lines of each text, so that equal lines share an id."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    return RaggedArray.of_lengths(
        line_ids, line_lists.value_lengths().to_numpy()
    ).where(is_non_blank)


def statistics_of(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` for each text."""
    counts = _count_byte_classes(texts)
    words = tokenize_whitespace(texts)
    lines = _encode_non_blank_lines(texts)
    n_non_space = sum(counts.values()) - counts["space"] - counts["continuation"]
    n_letters = counts["small"] + counts["capital"]
    n_words = words.lengths
    vocabulary, word_counts = words.tally()
    return make_struct_array(
        n_words=n_words.astype(float),
        mean_word_length=_safe_ratio(n_non_space, n_words),
        mean_line_words=_safe_ratio(n_words, lines.lengths),
        letter_share=_safe_ratio(n_letters, n_non_space),
        capital_share=_safe_ratio(counts["capital"], n_letters),
        digit_share=_safe_ratio(counts["digit"], n_non_space),
        symbol_share=_safe_ratio(counts["symbol"], n_non_space),
        stops_per_word=_safe_ratio(counts["stop"], n_words),
        pauses_per_word=_safe_ratio(counts["pause"], n_words),
        distinct_word_share=_safe_ratio(vocabulary.lengths, n_words),
        top_word_share=_safe_ratio(vocabulary.reduce(np.maximum, word_counts), n_words),
        repeated_trigram_share=_duplicate_ratio(shingles(words, 3)),
        repeated_line_share=_duplicate_ratio(lines),
    )

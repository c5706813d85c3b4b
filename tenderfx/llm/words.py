"""Vectorized tokenization and shingling, with words and shingles represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderfx.llm.ragged import RaggedArray, concat_ranges

BLANK = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes(BLANK if byte in separators else byte for byte in range(256)).lower()


_WHITE_SPACE_TABLE = _build_translation_table(WHITE_SPACE)
_PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks. Most words fit in the first block."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

    long_span_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(mix64(extra_blocks) + offsets.view(np.uint64)))
    return hashes


def _hash_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    space_terminated = RaggedArray.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = space_terminated.values.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != BLANK, prepend=False)
    )
    starts = boundaries[0::2].copy()
    stops = boundaries[1::2]
    hashes = _hash_spans(data, starts, stops - starts)
    return RaggedArray(hashes, np.searchsorted(starts, space_terminated.offsets))


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace, lowercase ASCII letters and return the token hashes."""
    return _hash_words(texts, _WHITE_SPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Split into lowercased runs of Unicode letters and digits and return the token hashes."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return _hash_words(pc.utf8_lower(cleaned), _PUNCTUATION_TABLE)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each sliding window of ``size`` words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    lengths = words.lengths
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    n_windows = max(len(padded) - size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1
    ):
        window_hashes += padded[position : position + n_windows] * multiplier
    counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(words))
    return RaggedArray.of_lengths(window_hashes[concat_ranges(starts, counts)], counts)

r"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Produces the same pre-tokens as the regular expression
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tenderfx.llm.ragged import RaggedArray

LETTER, NUMBER, SPACE, OTHER, UNSEEN = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"

# Character classes vary between Unicode versions, so use the tokenizer's own regex engine.
_CHAR_CLASS_REMOVERS = {
    LETTER: Replace(Regex(r"\p{L}"), ""),
    NUMBER: Replace(Regex(r"\p{N}"), ""),
    SPACE: Replace(Regex(r"\s"), ""),
}


def _classify_code_point(code_point: int) -> int:
    character = chr(code_point)
    return next(
        (k for k, r in _CHAR_CLASS_REMOVERS.items() if not r.normalize_str(character)),
        OTHER,
    )


_ASCII_CHAR_CLASSES = bytes(map(_classify_code_point, range(128))).ljust(
    256, bytes([UNSEEN])
)
_CHAR_CLASS_CACHE = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    for code_point in set(
        code_points[_CHAR_CLASS_CACHE[code_points] == UNSEEN].tolist()
    ):
        _CHAR_CLASS_CACHE[code_point] = _classify_code_point(code_point)
    char_classes[non_ascii] = _CHAR_CLASS_CACHE[code_points][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


def pre_tokenize(texts: RaggedArray) -> RaggedArray:
    """Split UTF-8 texts into one row per pre-token, reusing the same byte buffer."""
    data = texts.values
    char_classes = _classify_bytes(texts.values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; a plain space attaches to the next token.
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))

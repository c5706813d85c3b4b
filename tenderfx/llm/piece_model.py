"""A SentencePiece BPE model that encodes by backtracking instead of applying merges.

A sequence of pieces is the BPE encoding if and only if every adjacent pair is reproduced when BPE
is run on that pair's characters alone. The encoder therefore takes the longest piece starting at
each position, tries shorter ones until one is compatible with the previous piece, and backtracks
if none is. Every prefix has exactly one valid encoding, so a failed position is recorded in a
bitfield and never retried, which keeps the running time linear.
"""

import re
from array import array
from collections.abc import Callable
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tenderfx.llm.ragged import RaggedArray

Kind = ModelProto.SentencePiece

SPACE_MARK = "▁"
NO_PIECE = -1
REMEMBERED_RESULTS = 2**18
# Longer words rarely repeat, and caching them would make worker memory usage unbounded.
MAX_CACHED_BYTES = 48

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _validate_bpe_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    vocab = {piece.piece for piece in model.pieces if piece.type == Kind.NORMAL}
    if (
        trainer.model_type != TrainerSpec.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(piece.type in (Kind.USER_DEFINED, Kind.UNUSED) for piece in model.pieces)
        or not vocab.issuperset("".join(vocab))
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalization are supported"
        )


def _decode_piece(piece: Kind, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == Kind.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {Kind.CONTROL: "", Kind.UNKNOWN: unk_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()


class _BoundedCache(dict):
    """Memoization cache that is cleared when full. Uses half the memory of an ``lru_cache``."""

    def __init__(self, function: Callable, should_cache: Callable = lambda _: True):
        self._function = function
        self._is_worthwhile = should_cache

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= REMEMBERED_RESULTS:
            self.clear()
        if self._is_worthwhile(key):
            self[key] = result
        return result


class SentencePieceModel:
    """Batch encoder and decoder. Internally, ``SPACE_MARK`` is represented as a plain space."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        _validate_bpe_model(model)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._kinds = np.array([piece.type for piece in model.pieces], np.uint8)
        surfaces = [
            _decode_piece(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = {surfaces[i][0]: i for i in self._ids_of(Kind.BYTE)}

        vocab = {surfaces[i].decode(): i for i in self._ids_of(Kind.NORMAL)}
        self._texts = {i: text for text, i in vocab.items()}
        self._scores = {text: model.pieces[i].score for text, i in vocab.items()}
        self._sizes = [len(piece.piece) for piece in model.pieces]
        self._shorter = [NO_PIECE] * len(surfaces)
        self._opens_word = np.zeros(len(surfaces), bool)
        self._automaton = ahocorasick.Automaton()
        for text, piece_id in vocab.items():
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._shorter[piece_id] = next(
                (vocab[p] for p in prefixes if p in vocab), NO_PIECE
            )
            self._opens_word[piece_id] = text[0] == self._prefix
            self._automaton.add_word(text, (piece_id, len(text) - 1))
        self._automaton.make_automaton()

        # Text can be split at a character boundary unless a piece contains the byte pair across it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for text in vocab for pair in pairwise(text.encode())
        }:
            self._may_cut[left_byte, right_byte] = False

        self._word_ids = _BoundedCache(
            self._encode_word, lambda word: len(word) <= MAX_CACHED_BYTES
        )
        self._compatible = _BoundedCache(
            lambda pair: self._survive_merging(*divmod(pair, 1 << 32))
        )

    def _ids_of(self, kind: int) -> list[int]:
        return np.flatnonzero(self._kinds == kind).tolist()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the piece ids of each text, encoding each distinct word in the batch once."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        text_bytes = RaggedArray.of_bytes(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bytes.offsets] = True
        words = RaggedArray(data, np.flatnonzero(is_boundary))

        dict_encoded = words.to_bytes().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [self._word_ids[word] for word in distinct_words], pa.binary()
        )
        ids = RaggedArray.of_bytes(packed_ids.take(dict_encoded.indices), np.int32)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(words.offsets, text_bytes.offsets)]
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word as packed integer ids, using byte fallback for unknown characters."""
        text = word.decode()
        longest_matches = [NO_PIECE] * len(text)
        for end, (piece_id, end_offset) in self._automaton.iter(text):
            longest_matches[end - end_offset] = piece_id
        if NO_PIECE not in longest_matches:
            return array("i", self._backtrack(longest_matches)).tobytes()
        ids = array("i")
        for in_vocab, run in groupby(
            zip(longest_matches, text), lambda match: match[0] != NO_PIECE
        ):
            piece_ids, characters = zip(*run)
            if in_vocab:
                ids.extend(self._backtrack(list(piece_ids)))
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in "".join(characters).encode()
                )
        return ids.tobytes()

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Find the unique compatible piece sequence, given the longest match at each position."""
        sizes = self._sizes
        longest_prefix = self._shorter
        compatible = self._compatible
        failed = bytearray(len(longest_matches) // 8 + 1)
        stack = [NO_PIECE]
        position = 0
        piece_id = longest_matches[0]
        while True:
            stop = position + sizes[piece_id]
            if (
                not failed[stop >> 3] >> (stop & 7) & 1
                and compatible[stack[-1] << 32 | piece_id]
            ):
                stack.append(piece_id)
                if stop == len(longest_matches):
                    return stack[1:]
                position, piece_id = stop, longest_matches[stop]
                continue
            while longest_prefix[piece_id] == NO_PIECE:
                failed[position >> 3] |= 1 << (position & 7)
                piece_id = stack.pop()
                position -= sizes[piece_id]
            piece_id = longest_prefix[piece_id]

    def _survive_merging(self, left: int, right: int) -> bool:
        """Check whether running BPE on the characters of two pieces reproduces those pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        expected = [
            self._texts[piece_id] for piece_id in (left, right) if piece_id != NO_PIECE
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == expected

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to text."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self._kinds
        ):
            raise ValueError(f"piece ids must lie between 0 and {len(self._kinds) - 1}")
        surfaces = RaggedArray.of_bytes(self._surfaces.take(ids.values))
        data = surfaces.values.tobytes()
        is_control = self._kinds[ids.values] == Kind.CONTROL
        texts = []
        for start, stop in pairwise(ids.offsets.tolist()):
            # Control pieces produce no output, but a UTF-8 sequence must not span one.
            control_indices = start + np.flatnonzero(is_control[start:stop])
            boundaries = surfaces.offsets[[start, *control_indices, stop]].tolist()
            text = "".join(
                _decode_utf8_lossy(data[a:b]) for a, b in pairwise(boundaries)
            )
            if (
                text
                and self._opens_word[
                    ids.values[start + is_control[start:stop].argmin()]
                ]
            ):
                text = text[1:]
            texts.append(text)
        return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))

"""Test that token counts and SentencePiece IDs match the reference tokenizer libraries."""

import hashlib
import json
import random
import string
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderfx.llm import piece_model, queries
from tenderfx.llm.inputs import BYTE_PAIR_FILE, PIECE_MODEL_FILE, get_tokenizer_path
from tenderfx.llm.piece_model import SentencePieceModel
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.sentence_pieces import decode_pieces, encode_and_decode, encode_pieces
from tenderfx.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text

FRAGMENTS = [
    *"'stredvml1.=é漢😀▁\0 \n\r\t\x1c\x85\xa0　",
    " " * 7,
    "aaa",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1
)
EDGE_CASE_DOCUMENTS = [
    *[
        (1, None),
        (2, ""),
        (None, " "),
        (3, "it's"),
        (3, "it's"),
        (4, generate_text("long", 30_000)),
    ],
    *[
        (5, "a" * 50_001),
        (6, " " * 5001 + "x"),
        (7, generate_text("unbroken", 3000).replace(" ", "")),
    ],
]


@cache
def byte_pairs() -> tuple[Tokenizer, TokenCounter]:
    tokenizer_json = Path(get_tokenizer_path(BYTE_PAIR_FILE)).read_text()
    return Tokenizer.from_str(tokenizer_json), TokenCounter(json.loads(tokenizer_json))


@cache
def pieces() -> tuple[SentencePieceProcessor, SentencePieceModel]:
    serialized = Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    return SentencePieceProcessor(model_proto=serialized), SentencePieceModel(
        serialized
    )


def n_tokens(text: str | None) -> int:
    return len(byte_pairs()[0].encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_vectorized_bpe_counts_match_reference(texts):
    assert byte_pairs()[1].count(pa.array(texts)).tolist() == list(map(n_tokens, texts))


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "ACGT", "漢字的一是了の", "абвгдео"]
)
def test_long_pre_token_count_matches_reference(letters):
    text = "".join(random.Random(0).choices(letters, k=200_000))
    assert byte_pairs()[1].count(pa.array([text])).tolist() == [n_tokens(text)]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_backtracking_encoder_matches_reference(texts):
    reference, model = pieces()
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == reference.encode(
        texts
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(piece_model, "REMEMBERED_RESULTS", 5)
    (reference, model), texts = pieces(), [generate_text("forgotten", 300)]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == reference.encode(
        texts
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.sampled_from([1, 2, 132, 153, 229, 28705]))
    )
)
def test_decoding_arbitrary_ids_matches_reference(id_lists):
    reference, model = pieces()
    decoded = model.decode(
        RaggedArray.of_lists(pa.array(id_lists, pa.list_(pa.int32())))
    )
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_count_tokens_handles_edge_case_rows(spark, documents):
    df = corpora.with_conflicting_columns(create_documents_df(spark, documents))
    counts_df = count_tokens(df, get_tokenizer_path(BYTE_PAIR_FILE))
    assert counts_df.columns == [*df.columns, "n_bytes", "n_tokens"]
    expected = [
        (n, len((text or "").encode()), n_tokens(text)) for n, text in documents
    ]
    assert_rows_equal(rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_encode_and_decode_handle_edge_case_rows(spark, documents):
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    encoded_df = encode_pieces(
        corpora.with_conflicting_columns(create_documents_df(spark, documents)),
        model_path,
    )
    expected = [
        (n, pieces()[0].encode(text or ""), text or "") for n, text in documents
    ]
    assert_rows_equal(
        rows(decode_pieces(encoded_df, model_path), "doc_id", "piece_ids", "decoded"),
        expected,
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        encode_and_decode(df, get_tokenizer_path(PIECE_MODEL_FILE)).first().decoded
        == "a�"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


def test_queries_match_reference_without_shuffle(spark, sample_dir):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    counts, digests, reference = [], [], pieces()[0]
    for doc_id, text in corpora.load_documents(sample_dir):
        ids = reference.encode(text)
        count = n_tokens(text)
        counts.append((doc_id, len(text.encode()), count, count > 1024))
        joined_ids = ",".join(map(str, ids))
        digests.append(
            (doc_id, len(ids), sha256(joined_ids), sha256(reference.decode(ids)))
        )
    for query, expected in [
        (queries.token_counts, counts),
        (queries.piece_round_trip, digests),
    ]:
        result = query(spark, sample_dir)
        assert "Exchange" not in get_physical_plan(result)
        assert_rows_equal(result, expected)

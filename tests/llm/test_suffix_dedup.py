"""Tests for exact substring deduplication against a brute-force reference implementation."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderfx.llm.prefix_free_parse import PrefixFreeParser
from tenderfx.llm.queries import repeated_passage_removal
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.suffix_dedup import remove_repeats
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text

TEXTS = st.lists(st.text("ab\0", max_size=80).map(str.encode), min_size=1, max_size=5)


def deduplicate_brute_force(documents, min_bytes=100):
    seen, results = set(), []
    for doc_id, text in corpora.sort_by_doc_id(documents):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (substring := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(substring)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(df, documents, min_bytes=100):
    result = rows(remove_repeats(df, min_bytes), "doc_id", "removed", "kept")
    assert_rows_equal(result, deduplicate_brute_force(documents, min_bytes))


@given(TEXTS, st.integers(5, 24))
def test_each_min_length_substring_starts_in_exactly_one_phrase(texts, min_bytes):
    corpus = RaggedArray.of_bytes(pa.array(texts))
    phrases = PrefixFreeParser(min_bytes).phrases(corpus)
    start_offsets = [
        p
        for a, b in zip(phrases.start, phrases.stop)
        for p in range(a, b - min_bytes + 1)
    ]
    bounds = zip(corpus.offsets, corpus.offsets[1:])
    assert start_offsets == [p for a, b in bounds for p in range(a, b - min_bytes + 1)]
    assert (
        phrases.trigger + PrefixFreeParser(min_bytes).trigger_bytes
        <= phrases.start + min_bytes
    ).all()


@given(TEXTS, st.integers(5, 24))
def test_corpus_order_matches_sorted_substrings(texts, min_bytes):
    texts, parser = [*texts, b"ab" * min_bytes], PrefixFreeParser(min_bytes)
    data = b"".join(texts)
    phrases = parser.phrases(RaggedArray.of_bytes(pa.array(texts)))
    tails, heads = zip(*sorted((data[t:b], data[a:t]) for _, a, t, b in zip(*phrases)))
    order = parser.corpus_order(
        RaggedArray.of_bytes(pa.array(heads)), RaggedArray.of_bytes(pa.array(tails))
    )
    actual = [
        (heads[row] + tails[row])[len(heads[row]) - lead :][:min_bytes]
        for row, lead in zip(order.row, order.lead)
    ]
    substrings = [
        t[p : p + min_bytes] for t in texts for p in range(len(t) - min_bytes + 1)
    ]
    assert actual == sorted(substrings)
    assert order.is_new.tolist() == [a != b for a, b in zip([None, *actual], actual)]


def test_default_minimum_duplicate_length_is_100_bytes(spark):
    shared = "".join(f"{n:02}" for n in range(50))
    documents = [
        (1, f"a{shared}b"),
        (2, f"c{shared}d"),
        (3, f"e{shared[:99]}"),
        (4, shared[99:]),
    ]
    assert_rows_equal(
        remove_repeats(create_documents_df(spark, documents)).select("doc_id", "kept"),
        [
            (doc_id, b"cd" if doc_id == 2 else text.encode())
            for doc_id, text in documents
        ],
    )


def test_frequent_passages_and_runs_across_partition_boundaries(
    spark, many_borders, no_broadcast
):
    passage = generate_text("passage", 30)
    original = generate_text("original", 150)
    texts = [
        f"{generate_text(n, n % 5)} {passage} {generate_text(-n, n % 7)}"
        for n in range(40)
    ]
    texts += [corpora.replace_random_words(original, n, n % 3) for n in range(12)]
    texts += [
        "a" * 250,
        "ab" * 90,
        "\0" * 130,
        "\0" * 100,
        "é" * 70,
        passage[:60],
        passage[60:],
    ]
    documents = [(n * 37 % 101 - 50, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(create_documents_df(spark, documents), documents)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    duplicate_text = generate_text("copied", 40)
    documents = [
        (5, None),
        (6, ""),
        (None, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, None),
    ]
    documents += [(8, long_text + long_text[1000:5000]), (9, long_text[7:])]
    assert_matches_brute_force(
        corpora.with_conflicting_columns(create_documents_df(spark, documents)),
        documents,
        min_bytes=31,
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [])


def test_parser_rejects_too_small_min_bytes():
    with pytest.raises(ValueError):
        PrefixFreeParser(4)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    documents = corpora.load_documents(sample_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for n, spans, deduplicated in deduplicate_brute_force(documents)
    ]
    assert_rows_equal(repeated_passage_removal(spark, sample_dir), expected)

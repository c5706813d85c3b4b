"""Tests that copied or paraphrased benchmark items are flagged and clean documents are not."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tenderfx.llm.decontamination import (
    IMPLIED_ANSWER_WORDS,
    RetrievalConfig,
    find_leaks,
)
from tenderfx.llm.paraphrase_checks import ItemMatcher, LeakCriteria
from tenderfx.llm.passages import STRIDE_WORDS
from tenderfx.llm.queries import benchmark_leaks
from tenderfx.llm.randomized_svd import (
    BAND_ROWS,
    SparseMatrix,
    distributed_sum,
    right_singular_vectors,
)
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, create_documents_df, generate_text

ITEM_SCHEMA = "item_id long, text string"


def collect_leaked_item_ids(leaks_df):
    leak_rows = rows(leaks_df, "doc_id", "leaks")
    return [
        (doc_id, [leak["item_id"] for leak in leaks]) for doc_id, leaks in leak_rows
    ]


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def find_leaks_brute_force(documents, items):
    matchers = [
        (
            item_id,
            set(item),
            ItemMatcher(
                item, item[-IMPLIED_ANSWER_WORDS:], LeakCriteria(), implied=True
            ),
        )
        for item_id, item in items
    ]
    for doc_id, text in documents:
        words = tokenize_words(text)
        for item_id, item_words, matcher in matchers:
            if not item_words.isdisjoint(words) and (
                leak := matcher.best_leak(words, [(0, len(words))])
            ):
                yield doc_id, item_id, *leak


def build_contaminated_documents(data_dir, insertions):
    """Yield one document per word list, inserting it at random into a stored document's prefix."""
    prefixes = [
        tokenize_words(text[:700]) for _, text in corpora.load_documents(data_dir)
    ]
    rng = random.Random(0)
    for doc_id, words in enumerate(insertions):
        prefix = rng.choice(prefixes)
        position = rng.randint(0, len(prefix))
        yield doc_id, " ".join(prefix[:position] + words + prefix[position:])


def to_sparse_matrix(dense):
    indices = np.nonzero(dense)
    return SparseMatrix(*indices, dense[indices], dense.shape)


@given(*[st.lists(st.integers(1, 4), max_size=80)] * 2)
def test_lcs_length_matches_dynamic_programming(item, text):
    lengths = [0] * (len(item) + 1)
    for word in text:
        previous = lengths.copy()
        for n, item_word in enumerate(item):
            lengths[n + 1] = (
                previous[n] + 1
                if item_word == word
                else max(previous[n + 1], lengths[n])
            )
    assert ItemMatcher(item, [], LeakCriteria()).common_words(text) == lengths[-1]


def test_randomized_svd_finds_leading_singular_vectors():
    rng = np.random.default_rng(0)
    topics = rng.random((6, 90)) * (rng.random((6, 90)) < 0.2)
    dense = (rng.random((400, 6)) < 0.2) * 2.0 ** np.arange(6) @ topics
    actual = right_singular_vectors(to_sparse_matrix(dense).gram_product, 90, rank=4)
    assert np.allclose(abs(np.linalg.svd(dense).Vh[:4] @ actual), np.eye(4), atol=1e-3)


def test_gram_product_splits_tall_matrix_into_row_bands():
    rng = np.random.default_rng(0)
    shape = (2 * BAND_ROWS + 5, 9)
    dense = rng.random(shape) * (rng.random(shape) < 0.2)
    probes = rng.random((9, 3))
    assert [band.shape[0] for _, band in to_sparse_matrix(dense).bands()] == [
        BAND_ROWS,
        BAND_ROWS,
        5,
    ]
    assert np.allclose(
        to_sparse_matrix(dense).gram_product(probes), dense.T @ dense @ probes
    )


def test_finds_items_at_and_after_band_boundary(spark):
    items = [(n, generate_text(n, 30)) for n in (1, 2)]
    text = " ".join(
        [
            generate_text("a", BAND_ROWS * STRIDE_WORDS),
            items[0][1],
            generate_text("b", 999),
            items[1][1],
        ]
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [(7, text)]),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert collect_leaked_item_ids(leaks_df) == [(7, [1, 2])]


def test_distributed_sum_aggregates_across_partitions(spark):
    def compute_partial_sums(batches):
        return (
            np.outer([1, 2], [batch[0].to_numpy().sum(), len(batch)])
            for batch in batches
        )

    total = distributed_sum(spark.range(0, 100, 1, 7), compute_partial_sums, (2, 2))
    assert total.tolist() == [[4950, 100], [9900, 200]]


def test_finds_paraphrases_with_multiple_low_rank_blocks(spark, sample_dir):
    rng = random.Random(0)
    texts = sorted({t for _, t in corpora.load_documents(sample_dir)})
    vocabulary = re.findall(r"\w+", " ".join(texts[:300]))
    items = [
        " ".join(rng.choices(vocabulary, k=rng.randint(15, 90))) for _ in range(300)
    ]
    documents = list(enumerate(texts))
    for n, item in enumerate(items):
        paraphrase = (
            replace_random_words(item, n, len(item.split()) // 5)
            .title()
            .replace(" ", " so, ", 2)
        )
        before, separator, after = texts[n].partition(". ")
        documents[n] = (
            n,
            f"{before} “{paraphrase if n % 2 else item}”{separator}{after}",
        )
    benchmark_df = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    retrieval = RetrievalConfig(rank=128, block_bytes=60_000)
    leaks_df = find_leaks(
        create_documents_df(spark, documents), benchmark_df, retrieval=retrieval
    )
    assert_rows_equal(
        collect_leaked_item_ids(leaks_df),
        [(n, [n] * (n < len(items))) for n, _ in documents],
    )


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = generate_text("question", 30)
    paraphrase = replace_random_words(question, 0, 12)
    shuffled = " ".join(sorted(question.split()))
    documents = [
        (1, f"{paraphrase} It is: forty-two"),
        (2, paraphrase),
        (3, f"{shuffled} forty two"),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, question, "Forty two")], f"{ITEM_SCHEMA}, answer string"
    )
    assert_rows_equal(
        find_leaks(create_documents_df(spark, documents), benchmark_df).select(
            "doc_id", "leaks"
        ),
        [(1, [{"item_id": 7, "share": 0.6, "has_answer": True}]), (2, []), (3, [])],
    )


def test_short_question_is_flagged_when_answer_brings_it_to_min_word_count(spark):
    # These questions and texts are synthetic test data.
    items = [
        (1, "Who wrote Pride and Prejudice?", "Jane Austen"),
        (2, "Is blood red or blue?", "Red"),
        (3, "Capital of Peru?", "Lima"),
        (4, "Name the largest known planet", None),
        (5, "Motto?", "All for one, one for all"),
        (6, "?", "All for one, one for all"),
    ]
    cases = [
        ("Quiz: who wrote Pride and Prejudice? Jane Austen.", [1]),
        ("Who wrote Pride and Prejudice? Nobody knows.", []),
        ("Jane Austen lived in Bath.", []),
        ("Is blood red or blue? Red!", [2]),
        ("Is blood red or blue?", []),
        ("Capital of Peru? Lima.", []),
        ("Name the largest known planet, the largest known planet!", []),
        ("Their motto: all for one, one for all.", [5]),
    ]
    documents_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    leaks_df = find_leaks(
        documents_df, spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    )
    assert_rows_equal(
        collect_leaked_item_ids(leaks_df),
        [(n, leaks) for n, (_, leaks) in enumerate(cases)],
    )


def test_flags_13_gram_but_not_12_gram_overlap_with_long_item(spark):
    item = corpora.words("long item", 100)
    documents = [
        (n, " ".join([generate_text(n, 40), *item[27 : 27 + n], generate_text(-n, 9)]))
        for n in (12, 13)
    ]
    benchmark_df = spark.createDataFrame([(7, " ".join(item))], ITEM_SCHEMA)
    assert_rows_equal(
        collect_leaked_item_ids(
            find_leaks(create_documents_df(spark, documents), benchmark_df)
        ),
        [(12, []), (13, [7])],
    )


def test_finds_ngrams_at_every_offset_of_every_item(spark, large_dir):
    benchmark_df = spark.read.parquet(f"{large_dir}/benchmark.parquet")
    ngrams = [
        (item_id, item[start : start + size])
        for item_id, item in (
            (item_id, tokenize_words(text)) for item_id, text in rows(benchmark_df)
        )
        for size in range(13, 21)
        for start in range(len(item) - size + 1)
    ]
    documents = list(
        build_contaminated_documents(large_dir, (words for _, words in ngrams))
    )
    leaks_by_doc = dict(
        collect_leaked_item_ids(
            find_leaks(create_documents_df(spark, documents, 8), benchmark_df)
        )
    )
    n_missed = sum(
        item_id not in leaks_by_doc[doc_id]
        for doc_id, (item_id, _) in enumerate(ngrams)
    )
    assert n_missed == 0, f"{n_missed} of {len(ngrams)} missed"


def test_matches_brute_force_when_rarest_words_are_masked(spark, large_dir):
    benchmark_df = spark.read.parquet(f"{large_dir}/benchmark.parquet")
    items = [(item_id, tokenize_words(text)) for item_id, text in rows(benchmark_df)]
    word_counts = Counter(word for _, item in items for word in item)
    insertions = []
    for _, item in items:
        by_rarity = sorted(
            range(len(item) - IMPLIED_ANSWER_WORDS), key=lambda p: word_counts[item[p]]
        )
        for n_masked in (3 * len(item) // 10, len(item) // 2, len(item) // 2 + 1):
            insertions.append(
                ["xx" if p in by_rarity[:n_masked] else w for p, w in enumerate(item)]
            )
        insertions += [item[len(item) // 2 - 6 :][:size] for size in (12, 13)]
    documents = list(build_contaminated_documents(large_dir, insertions))
    leaks_df = find_leaks(
        create_documents_df(spark, documents), benchmark_df
    ).selectExpr("doc_id", "inline(leaks)")
    actual = set(rows(leaks_df))
    expected = set(find_leaks_brute_force(documents, items))
    assert actual == expected, f"{len(expected - actual)} of {len(expected)} missed"


def test_handles_edge_case_rows_and_high_frequency_item(spark):
    item = generate_text("item", 20)
    other_item = generate_text("other", 200)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, item[:9]),
        (None, other_item),
    ]
    contaminated = [
        (9, item),
        (9, item),
        (None, item),
        *((n, f"{n} {item}") for n in range(10, 60)),
    ]
    documents = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 50_000)} {other_item}"),
        *contaminated,
    ]
    documents_df = corpora.with_conflicting_columns(
        create_documents_df(spark, documents)
    )
    assert_rows_equal(
        collect_leaked_item_ids(
            find_leaks(documents_df, spark.createDataFrame(items, ITEM_SCHEMA))
        ),
        [(1, []), (2, []), (3, [None]), *((doc_id, [1]) for doc_id, _ in contaminated)],
    )


def test_handles_empty_input(spark):
    records = [(1, generate_text(1, 20))]
    assert (
        collect_leaked_item_ids(
            find_leaks(
                create_documents_df(spark, []),
                spark.createDataFrame(records, ITEM_SCHEMA),
            )
        )
        == []
    )
    empty_benchmark_df = spark.createDataFrame([], ITEM_SCHEMA)
    assert collect_leaked_item_ids(
        find_leaks(create_documents_df(spark, records), empty_benchmark_df)
    ) == [(1, [])]


def test_query_flags_exactly_the_documents_containing_an_item(spark, large_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        (item_id, normalize(t))
        for item_id, t in rows(spark.read.parquet(f"{large_dir}/benchmark.parquet"))
    ]
    documents = [
        (doc_id, normalize(text)) for doc_id, text in corpora.load_documents(large_dir)
    ]
    expected = [
        (doc_id, sorted(item_id for item_id, item in items if item in text))
        for doc_id, text in documents
    ]
    assert_rows_equal(
        collect_leaked_item_ids(benchmark_leaks(spark, large_dir)), expected
    )

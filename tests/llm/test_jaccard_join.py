"""Tests for the Jaccard similarity join against an all-pairs baseline."""

import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tenderfx.llm import jaccard_join
from tenderfx.llm.jaccard_join import (
    JaccardSimilarity,
    near_duplicate_groups,
    find_similar_pairs,
)
from tenderfx.llm.queries import shingle_near_duplicates
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, create_documents_df, generate_text

SMALL_BLOCK_SIMILARITY = JaccardSimilarity(block_shingles=8 * 1024)


def build_shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def all_links(shingle_sets, threshold_percent=80):
    return [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def deduplicate_brute_force(documents, similarity=JaccardSimilarity()):
    documents = corpora.sort_by_doc_id(documents)
    shingle_sets = [
        build_shingle_set(text, similarity.shingle_words) for _, text in documents
    ]
    edges = [pair[:2] for pair in all_links(shingle_sets, similarity.percent)]
    roots = corpora.find_component_roots(len(shingle_sets), edges)
    return [
        (documents[n][0], len(shingle_sets[n]), documents[r][0], n == r)
        for n, r in enumerate(roots)
    ]


def assert_matches_brute_force(df, documents, similarity=JaccardSimilarity()):
    components_df = near_duplicate_groups(df, similarity)
    actual = rows(components_df, "doc_id", "n_shingles", "component_id", "kept")
    assert_rows_equal(actual, deduplicate_brute_force(documents, similarity))


def build_near_threshold_corpus():
    """Build a large cluster near the similarity threshold, a transitive chain and hard negatives."""
    original = generate_text("group", 120)
    chain_words = corpora.words("chain", 300)
    shared_prefix = generate_text("all", 60)
    texts = [replace_random_words(original, n, n % 5) for n in range(70)]
    texts += [replace_random_words(texts[n], -n, 2) for n in range(3, 70, 2)]
    texts += [
        " ".join(chain_words[start : start + 94]) for start in [*range(0, 120, 10), 121]
    ]
    texts += [f"{shared_prefix} {generate_text(n, 5 + n)}" for n in range(20)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(st.text("aAbÉé\0 \t\n\xa0", max_size=60), min_size=1), st.integers(1, 5)
)
def test_hashing_preserves_shingle_intersection_sizes(texts, size):
    hashed_sets = [
        set(row.tolist()) for row in JaccardSimilarity(size).sets(pa.array(texts))
    ]
    exact_sets = [build_shingle_set(text, size) for text in texts]
    intersection_sizes = [len(a & b) for a in hashed_sets for b in hashed_sets]
    assert intersection_sizes == [len(a & b) for a in exact_sets for b in exact_sets]


def test_finds_components_spanning_multiple_blocks(spark):
    documents = build_near_threshold_corpus()
    assert_matches_brute_force(
        create_documents_df(spark, documents), documents, SMALL_BLOCK_SIMILARITY
    )


def test_near_duplicate_and_templated_clusters_scale_linearly(spark, monkeypatch):
    n_loaded = spark.sparkContext.accumulator(0)
    original_tile_roots = jaccard_join._tile_roots

    def count_and_find_roots(similarity, members):
        n_loaded.add(len(members))
        return original_tile_roots(similarity, members)

    monkeypatch.setattr(jaccard_join, "_tile_roots", count_and_find_roots)
    template = generate_text("template", 104)
    original = generate_text("original", 200)
    texts = [f"{template} {generate_text(n, 18)}" for n in range(300)] + [
        f"{template} {generate_text('own', 10)}"
    ]
    documents = list(
        enumerate(texts + [replace_random_words(original, n, 1) for n in range(300)])
    )
    assert_matches_brute_force(
        create_documents_df(spark, documents), documents, SMALL_BLOCK_SIMILARITY
    )
    assert n_loaded.value < 6 * len(documents)


def test_custom_shingle_size_and_threshold_without_broadcast(spark, no_broadcast):
    rng = random.Random(1)
    documents = [(n, " ".join(rng.choices("abcdefgh", k=n % 9))) for n in range(150)]
    assert_matches_brute_force(
        create_documents_df(spark, documents),
        documents,
        JaccardSimilarity(shingle_words=2, percent=60),
    )


def test_returns_all_similar_pairs_between_equivalence_classes(spark):
    documents = build_near_threshold_corpus()
    shingle_sets = [build_shingle_set(text) for _, text in documents]
    class_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs_df, classes_df = find_similar_pairs(
        create_documents_df(spark, documents), SMALL_BLOCK_SIMILARITY
    )
    assert_rows_equal(classes_df, list(enumerate(class_ids)))
    assert_rows_equal(
        pairs_df,
        [pair for pair in all_links(shingle_sets) if {*pair[:2]} <= {*class_ids}],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 40_000)
    documents = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Few Words"),
        (6, "few\twords "),
    ]
    documents += [
        (7, "x y z"),
        (7, "x y z"),
        (None, "x y z"),
        (None, "alone"),
        (None, None),
    ]
    documents += [(8, long_text), (-9, replace_random_words(long_text, 1, 300))]
    assert_matches_brute_force(
        corpora.with_conflicting_columns(create_documents_df(spark, documents)),
        documents,
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = deduplicate_brute_force(corpora.load_documents(sample_dir))
    assert_rows_equal(shingle_near_duplicates(spark, sample_dir), expected)

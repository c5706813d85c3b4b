"""Tests for spherical-cap filters and embedding deduplication against an all-pairs baseline."""

import math
from itertools import product

import numpy as np
import pytest

from tenderfx.llm import embedding_dedup
from tenderfx.llm.cap_filters import CapFilters, ProductCode
from tenderfx.llm.embedding_dedup import near_duplicate_vectors
from tenderfx.llm.queries import embedding_near_duplicates
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def collect_components(df, **options):
    components_df = near_duplicate_vectors(df, **options)
    return rows(components_df, "vec_id", "n_links", "component_id", "kept")


def find_components_brute_force(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    roots = corpora.find_component_roots(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(roots)
    ]


def test_list_decoding_finds_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode(16, CapFilters(n_blocks=4, n_words=5, coverage=0.6), rng)
    vectors = unit(rng.standard_normal((40, 16)))
    scores = code.scores(vectors)
    expected = [
        (vector_index, filter_id)
        for vector_index in range(len(vectors))
        for filter_id, codewords in enumerate(product(range(5), repeat=4))
        if scores[range(4), vector_index, codewords].sum() >= code.threshold
    ]
    assert expected and sorted(zip(*code.decode(vectors))) == expected


@pytest.mark.parametrize(
    ("n_dimensions", "n_vectors"), [(10, 1), (64, 4_000_000), (301, 1)]
)
def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_do_not(
    n_dimensions, n_vectors
):
    left, orthogonal = unit(
        np.random.default_rng(1).standard_normal((2, 3000, n_dimensions))
    )
    orthogonal = unit(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.98 * left + math.sqrt(1 - 0.98**2) * orthogonal
    filters = CapFilters.for_size(n_vectors)
    left_filters, right_filters, orthogonal_filters = (
        list(map(set, filters.passed(v))) for v in (left, right, orthogonal)
    )
    assert np.mean([bool(a & b) for a, b in zip(left_filters, right_filters)]) > 0.999
    assert (
        np.mean([bool(a & b) for a, b in zip(left_filters, orthogonal_filters)]) < 0.001
    )


def test_counts_edges_once_across_blocks_labels_and_duplicates(spark, no_broadcast):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((30, 64))[np.minimum(rng.integers(0, 60, 500), 29)]
    vectors = centroids + rng.uniform(0.05, 0.2, (500, 1)) * rng.standard_normal(
        (500, 64)
    )
    vectors[rng.integers(0, 500, 80)] = vectors[0]
    labels = rng.integers(0, 2, 500)
    df = spark.createDataFrame(
        zip(range(500), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    assert_rows_equal(
        collect_components(df, block_vectors=25),
        find_components_brute_force(vectors, labels),
    )


def test_large_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    n_loaded = spark.sparkContext.accumulator(0)
    original_verify = embedding_dedup._verify

    def count_and_verify(min_cosine, tile):
        n_loaded.add(len(tile))
        return original_verify(min_cosine, tile)

    monkeypatch.setattr(embedding_dedup, "_verify", count_and_verify)
    rng = np.random.default_rng(3)
    noise_scale = np.where(np.arange(600) < 590, 0.02, 0.17)
    vectors = rng.standard_normal(64) + noise_scale[:, None] * rng.standard_normal(
        (600, 64)
    )
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], EMBEDDING_SCHEMA
    )
    assert_rows_equal(
        collect_components(df, block_vectors=20),
        find_components_brute_force(vectors, np.zeros(600)),
    )
    assert n_loaded.value < 10 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (None, [1e-300, 2e-300], 1)]
    duplicates += [(30, [1e300, 2e300], 1)]
    df = corpora.with_conflicting_columns(
        spark.createDataFrame(singletons + duplicates, EMBEDDING_SCHEMA)
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_rows_equal(collect_components(df), expected)


def test_handles_empty_input(spark):
    assert collect_components(spark.createDataFrame([], EMBEDDING_SCHEMA)) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    expected = find_components_brute_force(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert_rows_equal(embedding_near_duplicates(spark, sample_dir), expected)

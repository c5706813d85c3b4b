"""Near-duplicate detection for embeddings, using spherical-cap filters.

Exact duplicates are collapsed first. Each remaining vector is list-decoded to all filters that it
passes, and vectors are joined on those filters into tiles of bounded size; see ``cap_filters`` and
``groups``. Cosine similarities are verified in double precision, so there are no false positives,
but there is a small chance of false negatives. Tiles return counts and spanning edges, never pairs.

Large clusters of near-duplicates skip pairwise comparison: vectors within half the threshold angle
of one pivot are all linked to each other, so their links are counted with a sum.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tenderfx.llm import groups
from tenderfx.llm.cap_filters import CapFilters
from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    persist_to_scratch,
    persist_step,
    unwrap,
)
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.tasks import (
    Batches,
    make_record_batch,
    iter_keyed_slices,
    map_batches,
    map_groups,
)
from tenderfx.operators.components import connected_components
from tenderfx.operators.joins import lookup_join

MIN_COSINE = 0.98
BLOCK_VECTORS = 512
DECODED_COMPONENTS = 32 * 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    filters: CapFilters | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Add link counts and connected components to rows of ``vec_id``, ``embedding`` and ``label``.

    Two vectors are linked if they have the same label and dimension and their cosine similarity is
    at least ``min_cosine``. Adds ``n_links``, ``component_id`` (the smallest id in the component)
    and ``kept`` (true for one row per component). Rows are never linked if their label is null, or
    if their vector is null, empty, zero or has a null or non-finite element. Duplicate rows link to
    each other, and null ids sort last. By default the filters are sized for the number of vectors.

    An empty input produces an empty result. Other columns pass through unless they share a name
    with a result column.
    """
    keyed_df = with_surrogate_key(embeddings, "vec_id", "embedding")
    vectors = keyed_df.select("key", "row.label", "row.embedding")

    def compute_components() -> DataFrame:
        hashes = (xxhash64(lit(seed), "label", "embedding") for seed in (1, 2))
        fingerprint = when(_is_comparable(), struct(*hashes)).alias("fingerprint")
        exact_groups = groups.group_exact_duplicates(
            persist_to_scratch(vectors.select("key", fingerprint))
        )
        representatives = exact_groups.where("key = representative").select(
            "key", "n_copies"
        )
        comparable = join_results(
            vectors.where(_is_comparable()), representatives, "inner"
        )
        space = struct("label", size("embedding").alias("n_dimensions"))
        cap_filters = filters or CapFilters.for_size(exact_groups.count())
        members = _build_neighbourhoods(
            comparable.withColumn("space", space), cap_filters
        )

        edges = persist_to_scratch(
            _find_local_components(members, min_cosine, block_vectors)
        )
        counts = edges.groupBy(col("key").alias("representative")).agg(
            F.sum("n").alias("n")
        )
        n_links = coalesce("n", lit(0)) + col("n_copies") - 1
        link_counts = lookup_join(exact_groups, counts, ["representative"]).withColumn(
            "n", n_links
        )
        ids = keyed_df.select("key", col("row.vec_id").alias("id"))
        return groups.with_components(
            link_counts, connected_components(edges, "key", "root"), ids
        )

    result_df = join_results(
        keyed_df, persist_step(embeddings.sparkSession, compute_components)
    )
    return unwrap(
        result_df, n_links=col("n"), component_id=col("component_id"), kept=col("kept")
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _build_neighbourhoods(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return one row per vector and ``pivot`` sharing a filter, with all the vector's ``pivots``."""
    embeddings = vectors.select("key", xxhash64("space").alias("space"), "embedding")
    decoded = map_batches(
        embeddings, partial(_assign_buckets, filters), "key long, buckets array<long>"
    )
    postings = persist_to_scratch(decoded).selectExpr(
        "explode(buckets) as bucket", "key", "true as leads"
    )
    pivots = groups.assign_pivots(postings).groupBy("key").agg(collect_list("pivot"))
    members = vectors.join(pivots.toDF("key", "pivots"), "key")
    return persist_to_scratch(members.withColumn("pivot", explode("pivots")))


def _find_local_components(
    members: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return edges from ``key`` to ``root``, with counts ``n`` that sum to the key's link count."""
    members = members.withColumn("first", array_min("pivots"))
    centres = members.where("key = pivot").select("pivot", "space", "embedding")
    hot_pivots = groups.most_frequent_per_pivot(members, "first").where(
        col("n_members") > block_vectors
    )
    hot_pivots = hot_pivots.join(
        centres.withColumnRenamed("embedding", "centre"), "pivot"
    )

    # Members with the same first pivot have already been compared in that pivot's neighbourhood.
    is_main = col("first").eqNullSafe(col("main"))
    is_first_pivot = expr("first = pivot")
    is_core = (
        is_main & is_first_pivot & _within_half_angle("embedding", "centre", min_cosine)
    )
    members = persist_to_scratch(
        lookup_join(members, hot_pivots, ["pivot", "space"])
        .withColumns(
            {"is_core": is_core, "has_met": is_main & ~is_first_pivot, "weight": lit(1)}
        )
        .drop("first", "main", "n_members", "centre")
    )
    core = members.where("is_core").select("pivot", "key", "n_copies")
    totals = core.groupBy("pivot").agg(F.sum("n_copies").alias("total"))
    core_edges = lookup_join(core, totals, ["pivot"]).selectExpr(
        "key", "total - n_copies", "pivot"
    )

    tiles = groups.build_covering_tiles(
        members, block_vectors, expr("is_core or has_met")
    )
    verify = partial(_verify, min_cosine)
    tile_edges = map_groups(
        tiles, [*groups.TILE_KEY, "space"], verify, "key long, n long, root long"
    )
    return tile_edges.union(core_edges)


def _within_half_angle(left: str, right: str, min_cosine: float) -> Column:
    """Check for at most half the threshold angle; false if rounding or overflow could matter."""

    def dot_product(a: str, b: str) -> Column:
        terms = zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    squared_norms = dot_product(left, left), dot_product(right, right)
    is_safe = least(*squared_norms).between(1e-100, 1e100) & (
        greatest(*squared_norms) <= 1e100
    )
    bound = math.cos(math.acos(min_cosine) / 2) + 1e-9
    return is_safe & (
        dot_product(left, right) >= bound * sqrt(squared_norms[0] * squared_norms[1])
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow."""
    matrix = (
        RaggedArray.of_lists(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_buckets(filters: CapFilters, batches: Batches) -> Batches:
    """Assign each vector one bucket per filter it passes, scoped to its label and dimension."""
    for keys, spaces, embeddings in iter_keyed_slices(batches, DECODED_COMPONENTS):
        lengths = embeddings.value_lengths().to_numpy()
        for length in np.unique(lengths):
            mask = lengths == length
            filter_ids = filters.passed(_normalize_embeddings(embeddings.filter(mask)))
            buckets = RaggedArray(
                filter_ids.values ^ spaces[mask][filter_ids.owners()],
                filter_ids.offsets,
            )
            yield make_record_batch(key=keys[mask], buckets=buckets.to_lists())


def _verify(min_cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    tile = tile.sort_by("key")
    unit_vectors = _normalize_embeddings(tile["embedding"])
    blocks = tile["block"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    adjacency |= adjacency.T

    # To avoid double counting, count a pair in just one tile of its first shared neighbourhood.
    pivots = RaggedArray.of_lists(tile["pivots"])
    earlier_pivots = pivots.where(pivots.values < tile["pivot"][0].as_py())
    unique_pivots, columns = np.unique_inverse(earlier_pivots.values)
    memberships = np.zeros((len(tile), len(unique_pivots)), np.float32)
    memberships[earlier_pivots.owners(), columns] = 1
    count_mask = adjacency & (memberships @ memberships.T == 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        count_mask &= blocks[:, None] != blocks

    keys = tile["key"].to_numpy()
    n_links = count_mask @ tile["n_copies"].to_numpy()
    return make_record_batch(
        key=keys, n=n_links, root=keys[_label_components(adjacency)]
    ).filter(n_links > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots

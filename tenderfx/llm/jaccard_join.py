"""Exact Jaccard self-join on word shingles, with prefix filtering under several token orderings.

1. Group documents with identical shingle sets and keep one representative per group.
2. Prune sets with too many unique shingles to match any other set. Counting a fixed range of the
   hash space across the corpus rules out most sets at a fraction of the cost of a full count.
3. Count all shingles of the remaining sets, and compute each set's prefix of rare shingles under
   each of the global orderings in ``prefix_filters``.
4. Assign sets to tasks by their prefixes under the first ordering; see ``groups``. Each task
   intersects the candidates from all orderings and verifies the remaining pairs.

Shingles are compared by 64-bit hashes. No step caps or samples candidates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
)
from xxhash import xxh3_128_digest

from tenderfx.llm import groups
from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    raw_text,
    persist_to_scratch,
    persist_step,
    unwrap,
)
from tenderfx.llm.prefix_filters import (
    IN_FIRST_PREFIX,
    IS_LEADING,
    Tile,
    compute_prefix_flags,
)
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.tasks import (
    Batches,
    make_record_batch,
    iter_keyed_slices,
    map_batches,
    map_groups,
)
from tenderfx.llm.words import shingles, tokenize_whitespace
from tenderfx.operators.components import connected_components
from tenderfx.operators.joins import lookup_join

# Prefiltered fraction of the hash space, as a multiple of a set's allowed unique-shingle fraction.
PREFILTER_MARGIN = 1.5
# Minimum weight of a set, so that the block weight also bounds the number of sets per block.
MIN_SET_WEIGHT = 1024

_ORDERED_SETS_SCHEMA = "key long, size long, tokens binary, flags binary, leading array<long>, following array<long>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle yields a
    single shingle. ``block_shingles`` bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 256 * 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and percent must lie between 1 and 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return shingles(tokenize_whitespace(texts), self.shingle_words).tally()[0]

    def min_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size shares with any match."""
        return ceil(size * self.percent / 100)

    def min_overlap_upwards(self, size: Column) -> Column:
        """Return the stricter minimum overlap that applies to matches of equal or larger size."""
        return ceil(size * 2 * self.percent / (100 + self.percent))


def near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (minimum id in the connected component) and ``kept``.

    Exactly one row per component is kept, even among duplicate rows; null ids sort last. A text
    that is null or has no words has no shingles and matches nothing.

    Texts are never truncated, empty input gives an empty result, and other columns pass through
    unless an output column has the same name.
    """
    keyed_df = with_surrogate_key(documents)

    def build_components() -> DataFrame:
        sketches, duplicate_groups, sets = _prepare_shingle_sets(keyed_df, similarity)
        ids = keyed_df.select("key", col("row.doc_id").alias("id"))
        with_size = duplicate_groups.join(sketches.select("key", "size"), "key")
        return groups.with_components(
            with_size, _find_components(sets, similarity), ids
        )

    labelled = join_results(
        keyed_df, persist_step(documents.sparkSession, build_components)
    )
    return unwrap(
        labelled,
        n_shingles=col("size"),
        component_id=col("component_id"),
        kept=col("kept"),
    )


def find_similar_pairs(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of exact-duplicate groups, and the group of each document.

    The pairs have columns ``left_id``, ``right_id`` and ``jaccard``; the groups have ``doc_id`` and
    ``class_id``. A cluster of near-duplicates produces quadratically many pairs, so use
    ``near_duplicate_groups`` when only the clusters are needed.
    """
    keyed_df = with_surrogate_key(documents)
    _, duplicate_groups, sets = _prepare_shingle_sets(keyed_df, similarity)
    tiles = groups.build_covering_tiles(
        _build_neighbourhoods(sets), similarity.block_shingles
    )
    pair_schema = "left long, right long, jaccard double"
    pairs = _map_tiles(
        tiles, sets, partial(_find_tile_pairs, similarity), pair_schema
    ).distinct()

    def with_doc_ids(df: DataFrame, **id_columns: str) -> DataFrame:
        for key_column, id_column in id_columns.items():
            ids = keyed_df.select(
                col("key").alias(key_column), col("row.doc_id").alias(id_column)
            )
            df = lookup_join(df, ids, [key_column])
        return df

    return (
        with_doc_ids(pairs, left="left_id", right="right_id").select(
            "left_id", "right_id", "jaccard"
        ),
        with_doc_ids(duplicate_groups, key="doc_id", representative="class_id").select(
            "doc_id", "class_id"
        ),
    )


def _prepare_shingle_sets(
    keyed_df: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sketches, the exact-duplicate groups and the representatives' candidate sets."""
    texts = keyed_df.select("key", raw_text("row.text").alias("text"))
    sketch_schema = "key long, size long, fingerprint binary, screened array<long>"
    sketches = persist_to_scratch(
        map_batches(texts, partial(_compute_sketches, similarity), sketch_schema)
    )
    duplicate_groups = groups.group_exact_duplicates(sketches)

    def build_candidate_sets() -> DataFrame:
        duplicate_keys = duplicate_groups.where(
            col("key") != col("representative")
        ).select("key")
        candidate_keys = _prefilter_candidates(
            join_results(sketches.where("size > 0"), duplicate_keys, "left_anti"),
            similarity,
        )
        return _build_ordered_sets(
            join_results(texts, candidate_keys, "left_semi"), similarity
        )

    return (
        sketches,
        duplicate_groups,
        persist_step(keyed_df.sparkSession, build_candidate_sets),
    )


def _prefilter_candidates(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return keys of sets that can reach the minimum overlap without their screened unique shingles."""
    unique_counts = (
        sketches.select("key", explode("screened").alias("token"))
        .groupBy("token")
        .agg(F.min("key").alias("key"), count("*").alias("frequency"))
        .where("frequency = 1")
        .groupBy("key")
        .agg(count("*").alias("n_unique"))
    )
    set_stats = (
        sketches.select("key", "size")
        .join(unique_counts, "key", "left")
        .fillna({"n_unique": 0})
    )
    size = col("size")
    return set_stats.where(
        size - col("n_unique") >= similarity.min_overlap(size)
    ).select("key")


def _build_ordered_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's shared shingles and prefixes, dropping sets that share too few to match."""

    def prefix_length(min_overlap: Callable[[Column], Column]) -> Column:
        """Return the prefix length excluding unique shingles, which come first in every ordering."""
        return F.size("shared") - min_overlap(col("size")) + 1

    set_schema = "key long, size long, tokens array<long>"
    sets = persist_to_scratch(
        map_batches(texts, partial(_compute_shingle_sets, similarity), set_schema)
    )
    postings = sets.select("key", explode("tokens").alias("token"))
    # Persist so that both join sides are plain shuffles and AQE can split skewed shingles.
    frequencies = persist_to_scratch(
        postings.groupBy("token").count().where("count > 1")
    )
    shared_shingles = (
        postings.join(frequencies.hint("shuffle_hash"), "token")
        .repartition("key")
        .groupBy("key")
        .agg(collect_list(struct("token", "count")).alias("shared"))
        .join(sets.select("key", "size").hint("shuffle_hash"), "key")
        .withColumn("prefix_length", prefix_length(similarity.min_overlap))
        .withColumn("n_leading", prefix_length(similarity.min_overlap_upwards))
        .where("prefix_length > 0")
    )
    return map_batches(shared_shingles, _add_prefixes, _ORDERED_SETS_SCHEMA)


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Group sets into neighbourhoods by their prefix shingles.

    In any similar pair, the smaller set has a common shingle in the leading part of its prefix.
    """
    prefix = posexplode(concat("leading", "following")).alias("place", "bucket")
    postings = sets.select(
        "key", "size", F.size("leading").alias("n_leading"), prefix
    ).select(
        "bucket",
        "key",
        greatest("size", lit(MIN_SET_WEIGHT)).alias("weight"),
        (col("place") < col("n_leading")).alias("leads"),
    )
    return persist_to_scratch(groups.assign_pivots(postings))


def _find_components(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Find the connected components of the similarity graph without materializing all its edges.

    The first pass searches each block separately, which connects nearly all of a large cluster of
    near-duplicates in linear time. In multi-block neighbourhoods, a second pass compares only the
    members outside the largest component with all other members. If the leading members are fewer,
    it compares those instead, as when many documents share a template without being similar.
    """

    def find_tile_roots(tiles: DataFrame) -> DataFrame:
        return _map_tiles(
            tiles, sets, partial(_tile_roots, similarity), "node long, root long"
        )

    members = _build_neighbourhoods(sets)
    blocks = groups.build_single_block_tiles(members, similarity.block_shingles)
    roots = connected_components(find_tile_roots(blocks), "node", "root")
    multi_block_members = persist_to_scratch(
        blocks.where("n_blocks > 1").select(*members.columns).distinct()
    )
    if multi_block_members.isEmpty():
        return roots

    with_root = lookup_join(
        multi_block_members, roots.withColumnRenamed("node", "key"), ["key"]
    )
    with_root = with_root.withColumn("root", coalesce("root", "key"))
    follower_counts = multi_block_members.groupBy("pivot").agg(
        count_if(~col("leads")).alias("n_followers")
    )
    pivot_stats = groups.most_frequent_per_pivot(with_root, "root").join(
        follower_counts, "pivot"
    )
    with_stats = persist_to_scratch(lookup_join(with_root, pivot_stats, ["pivot"]))
    is_settled = expr("if(n_followers > n_main, not leads, root = main)")
    tiles = groups.build_covering_tiles(
        with_stats, similarity.block_shingles, is_settled
    )
    return connected_components(roots.union(find_tile_roots(tiles)), "node", "root")


def _map_tiles(tiles: DataFrame, sets: DataFrame, func, schema: str) -> DataFrame:
    set_data = sets.select("key", "size", "tokens", "flags")
    tile_members = tiles.select(*groups.TILE_KEY, "block", "key").join(set_data, "key")
    return map_groups(tile_members, groups.TILE_KEY, func, schema)


def _compute_sketches(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    prefilter_fraction = PREFILTER_MARGIN * (100 - similarity.percent) / 100
    max_prefilter_hash = min(int(prefilter_fraction * 2**64), 2**64 - 1)
    for keys, texts in iter_keyed_slices(batches):
        sets = similarity.sets(texts)
        fingerprints = [
            xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
        ]
        signed_hashes = RaggedArray(sets.values.view(np.int64), sets.offsets)
        yield make_record_batch(
            key=keys,
            size=sets.lengths,
            fingerprint=pa.array(fingerprints, pa.binary()),
            screened=signed_hashes.where(sets.values <= max_prefilter_hash).to_lists(),
        )


def _compute_shingle_sets(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    for keys, texts in iter_keyed_slices(batches):
        sets = similarity.sets(texts)
        tokens = RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()
        yield make_record_batch(key=keys, size=sets.lengths, tokens=tokens)


def _add_prefixes(batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["shared"].value_lengths().to_numpy()
        tokens, frequencies = (
            RaggedArray.of_lengths(field.to_numpy().copy(), lengths)
            for field in batch["shared"].flatten().flatten()
        )
        flags = RaggedArray(np.zeros(len(tokens.values), np.uint8), tokens.offsets)
        prefix_lengths = zip(
            batch["prefix_length"].to_pylist(), batch["n_leading"].to_pylist()
        )
        for set_tokens, counts, set_flags, (length, n_leading) in zip(
            tokens, frequencies, flags, prefix_lengths
        ):
            set_flags[:] = compute_prefix_flags(set_tokens, counts, length, n_leading)[
                np.argsort(set_tokens)
            ]
            set_tokens.sort()
        first_prefix_flags = flags.values & (IN_FIRST_PREFIX | IS_LEADING)
        yield make_record_batch(
            key=batch["key"],
            size=batch["size"],
            tokens=tokens.to_bytes(),
            flags=flags.to_bytes(),
            leading=tokens.where(first_prefix_flags & IS_LEADING).to_lists(),
            following=tokens.where(first_prefix_flags == IN_FIRST_PREFIX).to_lists(),
        )


def _load_tile(
    similarity: JaccardSimilarity, members: pa.RecordBatch
) -> tuple[np.ndarray, Tile]:
    members = members.sort_by("key")
    is_cross_block = members["low_block"][0] != members["high_block"][0]
    return members["key"].to_numpy(), Tile(
        RaggedArray.of_bytes(members["tokens"], np.int64),
        RaggedArray.of_bytes(members["flags"]).values,
        members["size"].to_pylist(),
        similarity.percent,
        members["block"].to_pylist() if is_cross_block else None,
    )


def _tile_roots(
    similarity: JaccardSimilarity, members: pa.RecordBatch
) -> pa.RecordBatch:
    keys, tile = _load_tile(similarity, members)
    roots = keys[tile.roots()]
    return make_record_batch(node=keys, root=roots).filter(keys != roots)


def _find_tile_pairs(
    similarity: JaccardSimilarity, members: pa.RecordBatch
) -> pa.RecordBatch:
    keys, tile = _load_tile(similarity, members)
    left, right, jaccard = np.array(list(tile.links())).reshape(-1, 3).T
    return make_record_batch(
        left=keys[left.astype(int)], right=keys[right.astype(int)], jaccard=jaccard
    )

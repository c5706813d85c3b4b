"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Texts are split into overlapping passages and weighted by TF-IDF. A randomised SVD over all passages
gives a latent space, in which corpus passages are compared with benchmark passages. Candidates with
a high cosine similarity are verified by their longest common subsequence with the item and the
presence of its answer. Short quotations and loose paraphrases can have a low similarity, so an
exact index of the items adds every passage that could contain a leak. The result is equivalent to
checking every item against every text.

The benchmark is searched in blocks of bounded size, and only data derived from one block is ever
broadcast or collected. Texts are scanned once per block and are never shuffled for the search.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tenderfx.llm import passages
from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    persist_to_scratch,
    persist_step,
    unwrap,
    valid_text,
)
from tenderfx.llm.leak_candidates import CandidateIndex
from tenderfx.llm.paraphrase_checks import ItemMatcher, LeakCriteria
from tenderfx.llm.ragged import RaggedArray, concat_ranges
from tenderfx.llm.randomized_svd import distributed_sum, right_singular_vectors
from tenderfx.llm.tasks import (
    Batches,
    make_record_batch,
    iter_keyed_slices,
    map_batches,
)
from tenderfx.llm.words import tokenize_alphanumeric

# Number of trailing words used as the answer when an item has no explicit one.
IMPLIED_ANSWER_WORDS = 4

_LEAKS_SCHEMA = "key long, item long, share double, has_answer boolean"


@dataclass(frozen=True)
class RetrievalConfig:
    """The SVD rank, the minimum cosine similarity of a candidate, and the benchmark block size.

    These settings affect performance, but not which leaks are found.
    """

    rank: int = 256
    min_cosine: float = 0.35
    block_bytes: int = 256 * 1024


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakCriteria = LeakCriteria(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``share`` and ``has_answer`` of each item a text restates.

    The benchmark has the columns ``item_id``, ``text`` and optionally ``answer``. Matching ignores
    case and punctuation. Null or empty documents and items never match, and benchmark items are
    deduplicated. Duplicate documents each get the same leaks.

    An item never matches if its text has no words, or if its text and answer together have fewer
    than ``rule.min_words``. If only its text is that short, it matches only along with its answer.

    Texts are never truncated, and an empty input produces an empty result. Other columns pass
    through unless they share a name with a result column.
    """
    spark = documents.sparkSession
    keyed_docs = with_surrogate_key(documents)
    texts = keyed_docs.select("key", valid_text("row.text").alias("text"))
    answer = valid_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        "item_id", valid_text("text").alias("text"), answer.alias("answer")
    )
    items = items.where(col("text") != "").distinct()
    n_bytes = items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / retrieval.block_bytes)

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.where(pmod(xxhash64(*items.columns), n_blocks) == block_id)
        block = block_items.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        matches = _search_block(texts, _BenchmarkBlock(block, rule), retrieval)
        ids = spark.createDataFrame(
            pa.table({"item": np.arange(len(block)), "item_id": block[0]})
        )
        return matches.join(broadcast(ids), "item")

    block_matches = [
        persist_step(spark, partial(find_block_leaks, block_id))
        for block_id in range(n_blocks)
    ]
    matches = reduce(DataFrame.union, block_matches)
    leak = struct("item_id", "share", "has_answer")
    leaks = matches.groupBy("key").agg(sort_array(collect_list(leak)).alias("leaks"))
    empty_array = array().cast(leaks.schema["leaks"].dataType)
    return unwrap(join_results(keyed_docs, leaks), leaks=coalesce("leaks", empty_array))


class _BenchmarkBlock:
    """A block of benchmark items, with words encoded from 1; out-of-vocabulary words map to 0."""

    def __init__(self, items: pa.Table, rule: LeakCriteria):
        questions, answers = (
            items[name].combine_chunks() for name in ("text", "answer")
        )
        words = np.append(
            tokenize_alphanumeric(questions).values,
            tokenize_alphanumeric(answers).values,
        )
        self._vocabulary = pa.array(np.unique(words))
        self.n_codes = len(self._vocabulary) + 1
        self._code_type = np.min_scalar_type(self.n_codes)
        questions, answers = self.encode(questions), self.encode(answers)
        self.questions = questions
        self.quoted_words = rule.min_quoted_words
        self.passages, self.item_of_passage = passages.split_items_into_passages(
            questions
        )
        self.matchers = [
            ItemMatcher(q, a or q[-IMPLIED_ANSWER_WORDS:], rule, implied=not a)
            for q, a in zip(
                map(np.ndarray.tolist, questions), map(np.ndarray.tolist, answers)
            )
        ]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Tokenize each text and map its words to vocabulary codes."""
        words = tokenize_alphanumeric(texts)
        codes = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        return RaggedArray(codes.astype(self._code_type), words.offsets)

    def pack(self, batches: Batches) -> Batches:
        """Encode (key, text) batches as keys and serialized word codes, all that later passes read."""
        for keys, texts in iter_keyed_slices(batches):
            yield make_record_batch(key=keys, codes=self.encode(texts).to_bytes())

    def unpack(self, batches: Batches) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        """Yield the keys and deserialized word codes of packed texts, one slice at a time."""
        for keys, codes in iter_keyed_slices(batches):
            yield keys, RaggedArray.of_bytes(codes, self._code_type)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The latent semantic index and exact candidate index of one block of benchmark items."""

    block: _BenchmarkBlock
    exact: CandidateIndex
    terms: passages.TermWeights
    basis: np.ndarray
    min_cosine: float

    def search(self, batches: Batches) -> Batches:
        """Yield the leaks found in batches of packed texts."""
        queries = self.terms.vectors(self.block.passages) @ self.basis
        # Rescale so that an item scores 1 against itself, however much the truncated SVD discards.
        queries /= np.maximum(
            (queries**2).sum(axis=1, keepdims=True), np.finfo(np.float32).eps
        )
        for keys, texts in self.block.unpack(batches):
            similar_pairs = [
                np.argwhere((band @ self.basis) @ queries.T >= self.min_cosine)
                + (offset, 0)
                for offset, band in self.terms.vectors(texts).bands()
            ]
            passage_indices, item_passage_indices = np.concatenate(similar_pairs).T
            pairs = [
                passage_indices << 32 | self.block.item_of_passage[item_passage_indices]
            ]
            for positions, items in self.exact.search(texts.values):
                pairs.append(
                    np.unique(
                        passages.get_passage_indices(texts, positions) << 32 | items
                    )
                )
            leaks = list(self._check(texts, *np.divmod(np.concatenate(pairs), 1 << 32)))
            if leaks:
                rows, items, shares, has_answer = map(np.array, zip(*leaks))
                yield make_record_batch(
                    key=keys[rows], item=items, share=shares, has_answer=has_answer
                )

    def _check(
        self, texts: RaggedArray, passage_indices: np.ndarray, items: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        counts = passages.count_passages(texts)
        stride = passages.STRIDE_WORDS
        rows = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(0, counts) * stride
        hits = np.column_stack([rows[passage_indices], items, starts[passage_indices]])
        candidates = defaultdict(lambda: defaultdict(set))
        for row, item, start in hits.tolist():
            candidates[row][item].add((start, start + 2 * stride))
        for row, spans_by_item in candidates.items():
            words = texts[row].tolist()
            for item, spans in spans_by_item.items():
                if leak := self.block.matchers[item].best_leak(words, spans):
                    yield row, item, *leak


def _search_block(
    texts: DataFrame, block: _BenchmarkBlock, retrieval: RetrievalConfig
) -> DataFrame:
    empty_df = texts.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    if not len(block.passages):
        return empty_df
    packed = persist_to_scratch(
        map_batches(texts, block.pack, "key long, codes binary")
    )

    def sum_over_corpus(map_fn, shape: tuple[int, ...]) -> np.ndarray:
        return distributed_sum(
            packed, lambda b: (map_fn(t) for _, t in block.unpack(b)), shape
        )

    frequencies = sum_over_corpus(
        lambda t: passages.passage_frequencies(t, block.n_codes), (block.n_codes,)
    )
    terms = passages.TermWeights.for_search(block.passages, frequencies)
    if not len(terms.rarity):
        return empty_df

    def gram_product(dense: np.ndarray) -> np.ndarray:
        """Multiply by the Gram matrix, weighting items and corpus equally so neither dominates."""
        corpus_product = sum_over_corpus(
            lambda t: terms.vectors(t).gram_product(dense), dense.shape
        )
        item_product = terms.vectors(block.passages).gram_product(dense)
        return corpus_product / frequencies[0] + item_product / len(block.passages)

    basis = right_singular_vectors(gram_product, len(terms.rarity), retrieval.rank)
    exact_index = CandidateIndex(
        block.questions, block.matchers, block.quoted_words, frequencies
    )
    index = _BenchmarkIndex(block, exact_index, terms, basis, retrieval.min_cosine)
    return map_batches(packed, index.search, _LEAKS_SCHEMA)

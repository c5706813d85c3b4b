"""Unsupervised topic discovery: cluster tenders by what they procure, without keyword lists.

Clustering raw words mostly finds boilerplate and place names. A better signal is how well a title
predicts the *other* words of the description, as "laptops" predicts "printers". The algorithm is
label propagation, scored with Dunning's (1993) log-likelihood ratio. Every word starts as its own
topic. In each iteration, a word is reassigned to the topic it best predicts in the opposite field
(title or description), and topics merge if they predict each other nearly as well as themselves.

Words, topics and their associations stay in DataFrames throughout, so their number is not capped.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tenderfx.functions.text import words
from tenderfx.models import features
from tenderfx.models.co_occurrences import (
    TOPIC,
    WORD,
    co_occurrences,
    pack_texts,
    count_topic_occurrences,
)
from tenderfx.operators.joins import lookup_join
from tenderfx.operators.ranking import top_n_per_group
from tenderfx.sources.storage import materialize, materialize_step, release_materialized

WORDS_PER_NAME = 5

# Minimum log-likelihood ratios to reassign a word to a topic, and to keep it as a topic keyword.
EVIDENCE_TO_MOVE, EVIDENCE_TO_SPEAK = 4.0, 10.0
# A keyword must co-occur with its topic in at least this fraction of the texts that contain it.
MIN_RELIABILITY = 0.1
# Two topics merge if the log lift between them reaches this fraction of their larger self log lift.
MERGE_THRESHOLD = 0.6
# In these warm-up iterations words only move to larger labels; there are no topics to merge yet.
RELABEL_PASSES = 2
# Convergence tolerance: stop when the relative gain in total word evidence falls below this.
MIN_GAIN = 0.005


def discover_topics(tenders: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each tender's ``topic``, that topic's ``topic_words`` and the ``keep`` columns.

    Topics are numbered from 1 in descending order of evidence; topic 0 is ``unclassified``.
    """
    tokenized = materialize(_tokenize(tenders, keep))
    keywords = materialize_step(tenders.sparkSession, partial(fit_topics, tokenized))

    tokens = tokenized.select(
        "_row", explode(concat("_title", "_further")).alias("word")
    )
    best_labels = (
        lookup_join(tokens, keywords, ["word"], "inner")
        .groupBy("_row", "label")
        # Sum integers so that the score does not depend on summation order.
        .agg(F.sum(ceil(col("weight") * 1e6)).alias("score"))
        .groupBy("_row")
        .agg(F.max(struct("score", "label")).label.alias("label"))
    )
    row_topics = lookup_join(best_labels, _build_topic_names(keywords), ["label"])
    assigned = tokenized.join(row_topics, "_row", "left").select(
        "topic", "topic_words", *keep
    )
    return assigned.fillna({"topic": 0, "topic_words": "unclassified"})


def fit_topics(tokenized: DataFrame) -> DataFrame:
    """Fit topics and return each keyword's ``word``, ``label``, ``evidence`` and ``weight``."""
    # Deduplicate texts: releases of one process repeat its text, which would inflate the evidence.
    texts = tokenized.select("_title", "_further").where(
        "size(_title) * size(_further) > 0"
    )
    texts = materialize(
        texts.distinct().withColumn("text", monotonically_increasing_id())
    )
    tokens = texts.select(
        size("_title").alias("n_title_words"),
        posexplode(concat("_title", "_further")).alias("place", "word"),
    ).select("word", (col("place") < col("n_title_words")).alias("in_title"))
    vocabulary = materialize(
        tokens.groupBy("word")
        .agg(
            count_if("in_title").alias("n_titles"),
            count_if(~col("in_title")).alias("n_descriptions"),
        )
        .where("n_titles + n_descriptions > 1")
        .withColumns({"subject": xxhash64("word"), "label": xxhash64("word")})
    )

    spark = texts.sparkSession
    n_texts = texts.count()
    evidence = 0.0
    blocks = materialize_step(spark, partial(pack_texts, texts, vocabulary))
    release_materialized(texts)
    for iteration in count():
        step = partial(
            _compute_associations,
            blocks,
            vocabulary,
            n_texts,
            iteration >= RELABEL_PASSES,
        )
        associations = materialize_step(spark, step)
        best_topics = _select_best_topics(associations)
        prev_evidence = evidence
        evidence = best_topics.agg(F.sum("evidence")).first()[0] or 0.0
        if evidence <= prev_evidence * (1 + MIN_GAIN) and (
            iteration > RELABEL_PASSES or not evidence
        ):
            break
        prev_vocabulary = vocabulary
        vocabulary = materialize(_relabel(vocabulary, associations, iteration))
        release_materialized(prev_vocabulary, associations)

    is_keyword = (col("evidence") >= EVIDENCE_TO_SPEAK) & (
        col("reliability") >= MIN_RELIABILITY
    )
    return vocabulary.join(best_topics.where(is_keyword), "subject").select(
        "word",
        col("candidate").alias("label"),
        "evidence",
        (col("reliability") * col("log_lift")).alias("weight"),
    )


def _tokenize(tenders: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract each tender's distinct title words and the words found only in its description."""
    title_words = sort_array(
        array_distinct(words(features.case_fold_text("tender_title")))
    )
    extra_words = sort_array(array_except(features.description_words(), "_title"))
    return tenders.withColumn("_title", title_words).select(
        *keep,
        "_title",
        extra_words.alias("_further"),
        monotonically_increasing_id().alias("_row")
    )


def _compute_associations(
    blocks: DataFrame, vocabulary: DataFrame, n_texts: int, of_topics: bool
) -> DataFrame:
    """Return the words and topics that have a significant association with a candidate topic."""
    positions = blocks.select("block", posexplode("words").alias("place", "word"))
    labelled = materialize(
        positions.join(vocabulary.hint("merge"), "word").drop("word")
    )
    topic_counts = materialize(count_topic_occurrences(blocks, labelled))
    block_words = labelled.join(topic_counts, "label")
    pair_counts = co_occurrences(
        blocks, block_words, n_texts, EVIDENCE_TO_MOVE, of_topics
    )

    topic_counts = topic_counts.toDF("subject", "n_titles", "n_descriptions")
    observed = col("observed")
    subject_counts = vocabulary.select(
        *topic_counts.columns, lit(WORD).alias("kind")
    ).union(topic_counts.withColumn("kind", lit(TOPIC)))
    base_rates = topic_counts.select(
        col("subject").alias("candidate"),
        (col("n_titles") / max(n_texts, 1)).alias("title_chance"),
        (col("n_descriptions") / max(n_texts, 1)).alias("description_chance"),
    )
    n_titles = col("n_titles")
    n_descriptions = col("n_descriptions")
    expected = n_titles * col("description_chance") + n_descriptions * col(
        "title_chance"
    )
    n_trials = n_titles + n_descriptions
    log_lift = log(observed / expected)
    n_misses = n_trials - observed
    miss_term = coalesce(
        n_misses * log(try_divide(n_misses, n_trials - expected)), lit(0.0)
    )
    return (
        pair_counts.join(subject_counts, ["kind", "subject"])
        .join(base_rates, "candidate")
        .select(
            "kind",
            "subject",
            "candidate",
            log_lift.alias("log_lift"),
            (observed * log_lift + miss_term).alias("evidence"),
            (observed / n_trials).alias("reliability"),
        )
        .where((col("log_lift") > 0) & (col("evidence") >= EVIDENCE_TO_MOVE))
    )


def _select_strongest_associations(associations: DataFrame) -> DataFrame:
    sort_key = struct("evidence", "candidate", "log_lift", "reliability")
    strongest = associations.groupBy("subject").agg(F.max(sort_key).alias("best"))
    return strongest.select("subject", "best.*")


def _select_best_topics(associations: DataFrame) -> DataFrame:
    return _select_strongest_associations(associations.where(col("kind") == WORD))


def _find_topic_merges(associations: DataFrame) -> DataFrame:
    """Map the ``label`` of each topic that should be merged to the larger label it merges into."""
    topic_pairs = associations.where(col("kind") == TOPIC)
    self_lifts = topic_pairs.where("subject = candidate").select("subject", "log_lift")
    similar_pairs = (
        topic_pairs.where("subject < candidate")
        .where(col("evidence") >= EVIDENCE_TO_SPEAK)
        .join(self_lifts.toDF("subject", "own_lift"), "subject", "left")
        .join(self_lifts.toDF("candidate", "other_lift"), "candidate", "left")
        .where(
            col("log_lift")
            >= MERGE_THRESHOLD * greatest("own_lift", "other_lift", lit(0.0))
        )
    )
    return (
        _select_strongest_associations(similar_pairs)
        .select("subject", "candidate")
        .toDF("label", "merged")
    )


def _relabel(
    vocabulary: DataFrame, associations: DataFrame, iteration: int
) -> DataFrame:
    """Reassign each word to its best topic, or its initial label if none, then merge topics."""
    has_topics = lit(iteration >= RELABEL_PASSES)
    # If all words could take a smaller label at once, neighbours would swap labels indefinitely.
    can_decrease = has_topics & (xxhash64("word", lit(iteration)) % 2 == 0)
    new_label = (
        when(col("candidate").isNull(), col("subject"))
        .when(can_decrease, col("candidate"))
        .otherwise(greatest("candidate", "label"))
    )
    return (
        vocabulary.join(_select_best_topics(associations), "subject", "left")
        .withColumn("label", new_label)
        .join(_find_topic_merges(associations).where(has_topics), "label", "left")
        .withColumn("label", coalesce("merged", "label"))
        .select(*vocabulary.columns)
    )


def _build_topic_names(keywords: DataFrame) -> DataFrame:
    """Assign each label a topic number and a name built from its highest-evidence keywords."""
    top_keywords = top_n_per_group(
        keywords, ["label"], [desc("evidence"), "word"], WORDS_PER_NAME
    )
    keyword_lists = top_keywords.groupBy("label").agg(
        sort_array(collect_list(struct("position", "word", "evidence"))).alias(
            "leading"
        )
    )
    max_evidence = col("leading")[0].evidence
    name_keywords = F.filter(
        "leading", lambda keyword: keyword.evidence > max_evidence / 10
    )
    return keyword_lists.select(
        "label",
        row_number().over(Window.orderBy(desc(max_evidence), "label")).alias("topic"),
        array_join(name_keywords.word, ", ").alias("topic_words"),
    )

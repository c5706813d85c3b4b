"""Keyword search evaluation and candidate terms for query expansion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    try_divide,
    when,
)

from tenderfx.functions.text import concat_text_columns, words
from tenderfx.operators.selection import FURNITURE, MAIN_TEXT_COLUMNS, Selection
from tenderfx.sources.storage import materialize


def compute_majority_labels(annotations: DataFrame) -> DataFrame:
    """Return each row's ``label`` by majority vote, excluding ties and rows with only null votes."""
    vote = when(col("is_furniture"), 1).when(~col("is_furniture"), -1)
    margins = annotations.groupBy("row_id").agg(F.sum(vote).alias("margin"))
    majorities = margins.where(col("margin") != 0)
    return majorities.select("row_id", (col("margin") > 0).alias("label"))


def evaluate_keyword_search(
    tenders: DataFrame, labels: DataFrame, selection: Selection = FURNITURE
) -> DataFrame:
    """Compute the precision and recall of the keyword search on labelled rows, per source."""
    hit, label = col("hit"), col("label")
    predictions = tenders.select("row_id", "source", selection.matches().alias("hit"))
    n_true_positives = count_if(hit & label)
    labelled = predictions.join(labels, "row_id")
    return labelled.groupBy("source").agg(
        count("*").alias("n_labelled"),
        n_true_positives.alias("n_true_hits"),
        count_if(hit & ~label).alias("n_false_hits"),
        count_if(~hit & label).alias("n_missed"),
        try_divide(n_true_positives, count_if(hit)).alias("hit_precision"),
        try_divide(n_true_positives, count_if(label)).alias("hit_recall"),
    )


def compute_word_lift(
    tenders: DataFrame, seed_term: str, min_matching: int = 5
) -> DataFrame:
    """Return the words that co-occur with ``seed_term`` in tenders, with their lift.

    Lift is the seed term's match rate among tenders with the word, divided by its overall rate.
    """
    texts = tenders.select(lower(concat_text_columns(MAIN_TEXT_COLUMNS)).alias("text"))
    flagged = texts.withColumn("is_match", col("text").contains(seed_term.lower()))
    # Add an empty-string sentinel to every tender to get the overall totals in the same scan.
    word = explode(array_union(words("text"), lit([""]))).alias("word")
    counts = (
        flagged.select("is_match", word)
        .groupBy("word")
        .agg(count_if("is_match").alias("n_matching"), count("*").alias("n_all"))
    )
    frequent = materialize(counts.where(col("n_matching") >= min_matching))
    match_rate = col("n_matching") / col("n_all")
    base_rate = frequent.where(col("word") == "").select(match_rate).scalar()
    candidates = frequent.where(
        (col("word") != "") & ~col("word").contains(seed_term.lower())
    )
    return candidates.withColumn("lift", match_rate / base_rate)

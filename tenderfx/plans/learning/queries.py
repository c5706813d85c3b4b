"""Regressions on tender values, and text classification beyond single-keyword matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, log, when

from tenderfx.models.classifier import classify_tenders
from tenderfx.models.regression import fit_lines, fit_source_and_year
from tenderfx.models.topics import discover_topics
from tenderfx.models.value_estimates import estimate_values
from tenderfx.operators.cleaning import parse_tenderer_count, with_source
from tenderfx.operators.keywords import (
    compute_word_lift,
    compute_majority_labels,
    evaluate_keyword_search,
)
from tenderfx.plans.inputs import Inputs


def value_tenderers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of tenderer count on log value for each country's furniture tenders."""
    variables = {"log_value": log("value_usd"), "n_tenderers": parse_tenderer_count()}
    return fit_lines(
        Inputs(spark, data_dir).furniture().withColumns(variables), "source", *variables
    )


def country_value_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's furniture value level, controlling for year."""
    return fit_source_and_year(Inputs(spark, data_dir).furniture())


def missing_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a USD value for every tender, alongside the actual value where known."""
    return estimate_values(Inputs(spark, data_dir, heavy=True).valued())


def furniture_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tender's furniture probability with a classifier trained on manual labels."""
    inputs = Inputs(spark, data_dir, heavy=True)
    return classify_tenders(
        inputs.tenders, compute_majority_labels(inputs.table("tender_labels"))
    )


def keyword_filter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the furniture keyword filter against the manual labels, per country."""
    inputs = Inputs(spark, data_dir)
    labels_df = compute_majority_labels(inputs.table("tender_labels"))
    return evaluate_keyword_search(
        with_source(inputs.tenders, inputs.legend), labels_df
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional keywords based on word lift in tenders that mention furniture."""
    return compute_word_lift(Inputs(spark, data_dir, heavy=True).tenders, "furniture")


def tender_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tenders into topics and return each topic's top words and mean value per country.

    ``n_tenders`` counts all rows in a group; the mean covers only the ``n_valued`` positive values.
    """
    converted_df = Inputs(spark, data_dir, heavy=True).valued()
    topics_df = discover_topics(converted_df, ["source", "value_usd"])
    positive_value = when(col("value_usd") > 0, col("value_usd"))
    return topics_df.groupBy("topic", "topic_words", "source").agg(
        count("*").alias("n_tenders"),
        count(positive_value).alias("n_valued"),
        avg(positive_value).alias("mean_value_usd"),
    )

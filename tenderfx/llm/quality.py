"""Document quality classifier using a sparse rule ensemble over text statistics."""

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tenderfx.llm.frames import extend
from tenderfx.llm.rule_ensemble import RuleEnsemble, RuleLearner
from tenderfx.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 50_000

logger = logging.getLogger(__name__)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    learner: RuleLearner = RuleLearner(),
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    Samples up to ``max_training_rows`` labelled documents by id hash and collects their statistics,
    not their texts, to the driver. Null labels and null ids are ignored, and multiple labels for a
    document are averaged. If there is only one class, logs a warning and returns a constant model
    that scores every text with that label, or with 1 if there are no labels.
    """
    hash_order = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_training_rows)
    )
    training_data = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            text_statistics(documents.sparkSession).alias("statistics"),
        )
        .select("doc_id", "label", "statistics.*")
        .distinct()
        .orderBy(*hash_order, *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    targets = training_data["label"].to_numpy()
    if targets.min(initial=1) == 1 or targets.max() == 0:
        logger.warning(
            "%d labelled documents, none of them different: no rules", len(targets)
        )
        return RuleEnsemble(math.inf if targets.all() else -math.inf, {})
    features = np.column_stack([training_data[name].to_numpy() for name in STATISTICS])
    return learner.fit(features, targets, STATISTICS)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, in a single pass without a shuffle.

    Null and empty texts are scored with all statistics set to 0.

    Texts are never truncated, and an empty input produces an empty result. Other columns pass
    through unless an output column has the same name.
    """
    features = text_statistics(documents.sparkSession)
    return extend(
        documents, features, lambda values: {"score": model.probability(values)}
    )

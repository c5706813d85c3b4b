"""Binary classifier for furniture tenders, trained on manually labelled examples."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if

from tenderfx.models import features
from tenderfx.operators.selection import FURNITURE, MAIN_TEXT_COLUMNS
from tenderfx.sources.storage import materialize

log = logging.getLogger(__name__)

N_FEATURES = 2**16
MAX_ITERATIONS = 25

# L2 regularization strength, relative to the loss of a single training row.
L2_PENALTY = 1.0


def classify_tenders(tenders_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute a ``score`` for each tender using logistic regression on unigrams and bigrams.

    Bigrams let the model distinguish "school furniture" from "street furniture". Holdout rows are
    excluded from training. Falls back to keyword matching unless the training set has both classes.
    """
    texts_df = tenders_df.select("row_id", *MAIN_TEXT_COLUMNS)
    labelled_df = texts_df.join(labels_df.where(~features.is_held_out()), "row_id")
    train_df = materialize(
        _featurize(labelled_df).select("features", col("label").cast("double"))
    )
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()

    if 0 < n_positive < n_rows:
        estimator = LogisticRegression(
            regParam=L2_PENALTY / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        predictions_df = estimator.fit(train_df).transform(_featurize(texts_df))
        scored_df = predictions_df.withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    else:
        log.warning(
            "%d of %d labels say furniture; scoring by keyword instead",
            n_positive,
            n_rows,
        )
        scored_df = texts_df.withColumn("score", FURNITURE.matches().cast("double"))
    return scored_df.select(
        "row_id",
        features.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).alias("predicted_furniture"),
    )


def _featurize(texts_df: DataFrame) -> DataFrame:
    bigrams = map(features.word_pairs, MAIN_TEXT_COLUMNS)
    tokens = concat(features.title_words(), features.description_words(), *bigrams)
    return features.with_features(texts_df, tokens, N_FEATURES)

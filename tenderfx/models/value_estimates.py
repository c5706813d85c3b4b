"""Estimate the USD value of tenders whose amount, date or exchange rate is missing."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    percentile_approx,
    rint,
    trim,
    when,
    year,
)

from tenderfx.functions.numbers import finite
from tenderfx.models import features
from tenderfx.operators.cleaning import parse_tenderer_count
from tenderfx.sources.storage import materialize

N_FEATURES = 2**16
MAX_ITERATIONS = 25

# The ridge penalty, in units of one training row's loss.
L2_PENALTY = 20.0

# The fraction of values in each tail that is treated as outliers.
OUTLIER_FRACTION = 0.01


def estimate_values(tenders: DataFrame) -> DataFrame:
    """Predict ``estimated_usd`` for every tender, whether or not it could be converted.

    The model is a ridge regression of log value on tender attributes other than the amount.
    Held-out rows are excluded from training. Labels and predictions are both clipped so that a
    single outlier cannot skew the model. If there is no training data, the estimate is 1.
    """
    positive_value = when(col("value_usd") > 0, col("value_usd"))
    dataset = materialize(
        features.with_features(tenders, _tokens(), N_FEATURES).select(
            "row_id",
            features.is_held_out().alias("held_out"),
            positive_value.alias("value_usd"),
            finite(log(positive_value)).alias("label"),
            "features",
        )
    )
    training = dataset.where(~col("held_out") & col("label").isNotNull())
    low, high = (
        percentile_approx("label", p) for p in (OUTLIER_FRACTION, 1 - OUTLIER_FRACTION)
    )
    n_rows, lower_bound, upper_bound = training.agg(count("*"), low, high).first()

    def clip_to_bounds(col_name: str) -> Column:
        # Round the bounds to integers so percentile approximation error does not affect the result.
        floor = math.floor(lower_bound or 0)
        ceiling = math.ceil(upper_bound or 0)
        return least(greatest(col_name, lit(floor)), lit(ceiling))

    if lower_bound == upper_bound:
        predictions = dataset.withColumn("prediction", lit(lower_bound or 0.0))
    else:
        estimator = LinearRegression(
            regParam=L2_PENALTY / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(training.withColumn("label", clip_to_bounds("label")))
        predictions = model.transform(dataset)
    estimate = exp(clip_to_bounds("prediction"))
    return predictions.select(
        "row_id", "held_out", "value_usd", estimate.alias("estimated_usd")
    )


def _tokens() -> Column:
    attributes = {
        "source": col("source"),
        "category": col("tender_mainprocurementcategory"),
        "subcategory": col("tender_additionalprocurementcategory"),
        "method": lower(trim("tender_procurementmethod")),
        "bids": rint(2 * log2(parse_tenderer_count())),
        "year": year("month"),
    }
    tags = [concat_ws("=", lit(name), value) for name, value in attributes.items()]
    return concat(array(*tags), features.title_words(), features.description_words())

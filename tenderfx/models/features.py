"""Text features for tenders. Feature hashing needs no vocabulary and keeps model size fixed."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all, upper

from tenderfx.functions.text import fold_case, concat_text_columns, words

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return true for the 20% of rows held out from training for model evaluation."""
    return col("row_id") % HOLDOUT_MODULUS == 0


def case_fold_text(column: str) -> Column:
    """Case-fold a text column, treating null as an empty string."""
    return fold_case(concat_text_columns([column]))


def title_words() -> Column:
    """Tokenize the title into uppercase words, keeping them distinct from description tokens."""
    return words(upper(case_fold_text("tender_title")))


def description_words() -> Column:
    """Tokenize the description into lowercase words."""
    return words(case_fold_text("tender_description"))


def word_pairs(column: str) -> Column:
    """Extract bigrams of consecutive words separated by a single space."""
    bigram_pattern = r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"
    return regexp_extract_all(case_fold_text(column), lit(bigram_pattern), 1)


def with_features(df: DataFrame, tokens: Column, n_features: int) -> DataFrame:
    """Add a ``features`` column containing a sparse binary vector of hashed tokens."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens)).drop("tokens")

"""Input tables, tokenizer paths and the train/holdout label split for the named corpus queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tenderfx.sources.tables import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.7


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory}/{filename}"


def is_held_out() -> Column:
    """Return true for the 25% of ids held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())

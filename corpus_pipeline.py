"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names or null values. Every stage processes texts of any length
without truncation and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from tenderfx.llm import inputs
from tenderfx.llm.decontamination import find_leaks
from tenderfx.llm.frames import persist_step, unwrap
from tenderfx.llm.jaccard_join import near_duplicate_groups
from tenderfx.llm.line_dedup import drop_shared_lines
from tenderfx.llm.quality import fit_quality_model, score_quality
from tenderfx.llm.sentence_pieces import encode_and_decode
from tenderfx.sources.storage import release_materialized
from tenderfx.sources.tables import read_table


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting all input columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _filter_and_unwrap(wrapped_df: DataFrame, condition: Column) -> DataFrame:
    return unwrap(wrapped_df.where(condition))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped
    together. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(docs, inputs.read_training_labels(spark, sf_dir))
    return _filter_and_unwrap(
        score_quality(_wrap_documents(docs), model),
        col("score") >= inputs.MIN_QUALITY_SCORE,
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each frequently repeated line from all but one document and recompute ``n_chars``.

    All rows are kept, even if their text is null or becomes empty. Duplicate rows count as
    separate documents, and null IDs sort last.
    """
    length_update = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap(
        drop_shared_lines(_wrap_documents(docs)), text=col("text"), **length_update
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates.

    Duplicate rows are reduced to one and null IDs sort last. Texts that contain no words are
    always kept.
    """
    return _filter_and_unwrap(near_duplicate_groups(_wrap_documents(docs)), col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table.

    Null and empty texts are kept, IDs are ignored, and duplicate rows are kept or dropped together.
    """
    docs_with_leaks = find_leaks(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unwrap(docs_with_leaks, size("leaks") == 0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and flag whether decoding restores its text.

    Returns one row per input row, regardless of its ID. Null and empty texts produce no tokens.
    """
    model_path = inputs.get_tokenizer_path(inputs.PIECE_MODEL_FILE)
    return encode_and_decode(docs.select("doc_id", "text"), model_path).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = persist_step(spark, partial(stage, spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs

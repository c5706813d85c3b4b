"""Queries that run each corpus operator on Parquet tables, reporting large outputs as digests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
)

from tenderfx.llm import inputs
from tenderfx.llm.decontamination import find_leaks
from tenderfx.llm.embedding_dedup import near_duplicate_vectors
from tenderfx.llm.frames import raw_text
from tenderfx.llm.jaccard_join import near_duplicate_groups
from tenderfx.llm.line_dedup import drop_shared_lines
from tenderfx.llm.pseudonyms import pseudonymize
from tenderfx.llm.quality import fit_quality_model, score_quality
from tenderfx.llm.sentence_pieces import encode_and_decode
from tenderfx.llm.suffix_dedup import remove_repeats
from tenderfx.llm.token_counts import count_tokens
from tenderfx.llm.warc import read_records, write_pages
from tenderfx.sources.storage import create_scratch_dir
from tenderfx.sources.tables import read_table

CONTEXT_TOKENS = 1024
# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.tenderfx.pseudonyms.secret"
DEMO_SECRET = "for demonstration only"

logger = logging.getLogger(__name__)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and summarize the result per document."""
    n_bytes = length(raw_text("text")).cast("long")
    return remove_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read the metadata back."""
    archive_dir = create_scratch_dir(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_records(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    model_path = inputs.get_tokenizer_path(inputs.PIECE_MODEL_FILE)
    joined_ids = array_join(col("piece_ids").cast("array<string>"), ",")
    return encode_and_decode(_texts(spark, data_dir), model_path).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a rule ensemble trained on 75% of the labels."""
    documents = _texts(spark, data_dir)
    model = fit_quality_model(documents, inputs.read_training_labels(spark, data_dir))
    return score_quality(documents, model).select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        (col("score") >= inputs.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document quotes or paraphrases."""
    return find_leaks(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.share"), lit(0.0)).alias("best_share"),
        "leaks",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents exceeding the context window."""
    counts = count_tokens(
        _texts(spark, data_dir), inputs.get_tokenizer_path(inputs.BYTE_PAIR_FILE)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    secret = spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    if secret == DEMO_SECRET:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return pseudonymize(_texts(spark, data_dir), secret).select(
        "doc_id", "text", size("findings").cast("long").alias("n_findings"), "findings"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors into connected components at cosine similarity >= 0.98."""
    components = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last one."""
    return drop_shared_lines(_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(raw_text("text"), 256).alias("kept_sha256"),
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.8 on 5-word shingles."""
    components = near_duplicate_groups(_texts(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "kept")

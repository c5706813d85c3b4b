"""Test that each pipeline stage removes only the test data it is meant to remove."""

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tenderfx.llm.inputs import PIECE_MODEL_FILE, get_tokenizer_path
from tenderfx.sources.storage import materialize
from tests.helpers import assert_rows_equal, rows
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, create_documents_df, generate_text


def write_tables(spark, output_dir, documents, labels, benchmark_items) -> str:
    documents_df = create_documents_df(spark, documents).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": corpora.with_conflicting_columns(documents_df),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = generate_text("footer", 8)
    benchmark_text = generate_text("item", 25)
    clean = [(n, generate_text(n, 100 + n)) for n in range(30)] + [
        (None, generate_text("nameless", 110))
    ]
    low_quality = [(n, "BUY!!! " * n) for n in range(30, 50)] + [
        (n, None) for n in range(50, 58)
    ]
    with_footer = [(n, f"{generate_text(n, 110)}\n{footer}") for n in (60, 61, 62)]
    duplicates = [clean[3], (70, replace_random_words(clean[4][1], 0, 1))]
    contaminated = [(80, f"{generate_text(80, 90)} {benchmark_text}")]
    labels = [(n, 1) for n, _ in clean + with_footer] + [(n, 0) for n, _ in low_quality]
    documents = clean + low_quality + with_footer + duplicates + contaminated
    data_dir = write_tables(spark, tmp_path, documents, labels, [(1, benchmark_text)])

    footer_deduped = [
        (60, generate_text(60, 110)),
        (61, generate_text(61, 110)),
        with_footer[2],
    ]
    expected_by_stage = [
        with_footer + duplicates + contaminated,
        footer_deduped + duplicates + contaminated,
        footer_deduped + contaminated,
        footer_deduped,
    ]
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        extra_values = ["extra"] * len(corpora.CONFLICTING_COLUMNS)
        assert_rows_equal(
            docs_df,
            [(n, text, len(text), *extra_values) for n, text in clean + expected],
        )

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected = [
        (n, reference_tokenizer.encode(text), True)
        for n, text in clean + footer_deduped
    ]
    assert_rows_equal(rows(encoded_df, "doc_id", "piece_ids", "round_trips"), expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, ""), (None, None)]])
def test_pipeline_handles_empty_texts_labels_and_benchmark(spark, tmp_path, documents):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents, [], [])
    )
    assert_rows_equal(result, [(doc_id, [], 0, True) for doc_id, _ in documents])

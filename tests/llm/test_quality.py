"""Tests for the rule ensemble quality model, using a known target function and held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tenderfx.llm.inputs import read_training_labels
from tenderfx.llm.quality import fit_quality_model, score_quality
from tenderfx.llm.queries import quality_scores
from tenderfx.llm.rule_ensemble import RuleLearner
from tenderfx.llm.text_statistics import STATISTICS, statistics_of
from tests.helpers import get_physical_plan, rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_text_stats = statistics_of(
        pa.array(["Aé, b 1#.\n\nAé, b 1#.", ""])
    ).to_pylist()
    expected = [
        6,
        7 / 3,
        3,
        3 / 7,
        1 / 3,
        1 / 7,
        1 / 7,
        1 / 3,
        1 / 3,
        1 / 2,
        1 / 3,
        1 / 4,
        1 / 2,
    ]
    assert list(text_stats.items()) == list(zip(STATISTICS, expected))
    assert set(empty_text_stats.values()) == {0}


def test_sparse_rule_model_learns_target_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 6)), columns=list("abcdef"))
    true_labels = (
        (features.a > 0.3) & (features.b <= 0.6) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.05)).astype(float)
    model = RuleLearner(penalty=0.3).fit(
        features.to_numpy()[:4000], noisy_labels[:4000], features.columns
    )

    scores_df = spark.createDataFrame(features[4000:]).select(
        model.probability(struct(*"abcdef"))
    )
    assert np.mean((np.ravel(rows(scores_df)) >= 0.5) == true_labels[4000:]) > 0.98
    assert len(model.weights) < 25 and "a > 0." in str(model)


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        generate_text(n, 40) if n % 2 else "spam!!! " * (10 + n) for n in range(60)
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, texts[1]),
        (1, texts[1]),
        (62, "spam!!! " * 50_000),
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (999, 0),
        (60, 0),
    ]
    df = corpora.with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *edge_cases])
    )
    model = fit_quality_model(
        df, spark.createDataFrame(labels, LABEL_SCHEMA), max_training_rows=50
    )

    scored = rows(score_quality(df, model), "text", "score")
    assert len(scored) == 65 and all(0 <= score <= 1 for _, score in scored)
    assert all(
        (score >= 0.7) != text.startswith("spam") for text, score in scored if text
    )
    assert len({score for text, score in scored if not text}) == 1


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_empty_or_single_class_labels_give_constant_score(spark, caplog, labels, score):
    df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert rows(score_quality(df, model), "score") == [(score,)] * 2
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
    assert "no rules" in caplog.text


def test_predicts_held_out_labels_in_single_pass(spark, large_dir):
    result = quality_scores(spark, large_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    labeled = result.toPandas().merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    assert labeled.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in labeled.doc_id
    ]

    held_out = labeled[labeled.held_out]
    assert set(held_out.doc_id).isdisjoint(
        read_training_labels(spark, large_dir).toPandas().doc_id
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.97

"""Tests for cross-document line deduplication against an in-memory baseline."""

import random
from collections import defaultdict

import pytest

from tenderfx.llm.line_dedup import LineDedupConfig, drop_shared_lines
from tenderfx.llm.queries import shared_line_removal
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    rows,
    run_sql,
)
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text


def deduplicate_brute_force(documents, config):
    documents = corpora.sort_by_doc_id(documents)
    docs_by_line = defaultdict(set)

    def get_docs_with_line(line):
        key = line.encode().strip().lower().decode()
        return docs_by_line[key] if len(key) >= config.min_length else set()

    def should_keep(line, doc_index):
        select_survivor = max if config.last_keeps else min
        return (
            len(get_docs_with_line(line)) < config.min_documents
            or select_survivor(get_docs_with_line(line)) == doc_index
        )

    for doc_index, (_, text) in enumerate(documents):
        for line in (text or "").split("\n"):
            get_docs_with_line(line).add(doc_index)
    for doc_index, (doc_id, text) in enumerate(documents):
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_index)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_brute_force(df, documents, config=LineDedupConfig()):
    actual = rows(
        drop_shared_lines(df, config), "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_rows_equal(actual, list(deduplicate_brute_force(documents, config)))


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(5, 2, last_keeps=False)]
)
def test_deduplicates_skewed_lines_across_partition_boundaries(
    spark, many_borders, no_broadcast, rule
):
    rng = random.Random(0)
    line_pool = [generate_text(n, 5) for n in range(150)] + [
        generate_text("hot", 6)
    ] * 120
    line_pool += ["", "é" * 19, "é" * 20, "É" * 20, "A" * 20, "a" * 20]
    line_pool += [f" \t{line_pool[0]}\r", f"\xa0{line_pool[0]}"]
    documents = [
        (n * 7 % 127, "\n".join(rng.choices(line_pool, k=6))) for n in range(120)
    ]
    assert_matches_brute_force(create_documents_df(spark, documents), documents, rule)


def test_handles_edge_case_rows(spark):
    line = generate_text("line", 8)
    long_text = "\n".join(
        line if n % 1000 == 7 else generate_text(n, 5) for n in range(20_000)
    )
    documents = [(1, None), (2, ""), (3, "\n"), (4, line), (4, line), (5, long_text)]
    documents += [(None, f"{line}\n{line}\n"), (None, None)]
    assert_matches_brute_force(
        corpora.with_conflicting_columns(create_documents_df(spark, documents)),
        documents,
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [])


def test_query_matches_duckdb_without_shuffling_text(spark, sample_dir):
    result_df = shared_line_removal(spark, sample_dir)
    assert "partitioning" not in get_physical_plan(result_df)
    assert_tables_equal(result_df, run_sql("shared_line_removal", sample_dir))

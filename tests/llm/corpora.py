"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Documents = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "result",
    "Kept",
    "size",
    "n",
    "spans",
    "n_dropped",
    "a.b",
)


def create_documents_df(
    spark, documents: Documents, n_partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def load_documents(data_dir: str) -> Documents:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_by_doc_id(documents: Documents) -> Documents:
    return sorted(
        documents, key=lambda document: (document[0] is None, document[0] or 0)
    )


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    letters = "aeiouklmnprstéß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(f"edit {seed}", n_edits)):
        tokens[position] = word
    return " ".join(tokens)


def find_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots

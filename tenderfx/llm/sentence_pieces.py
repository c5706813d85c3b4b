"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

Results match the ``sentencepiece`` library with sampling and BOS/EOS ids disabled; see
``piece_model`` for the algorithm. Rows are processed independently, so document ids and duplicate
rows have no effect. Models other than plain BPE with byte fallback raise ``ValueError``.
"""

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact

from tenderfx.llm.frames import extend, valid_text
from tenderfx.llm.piece_model import SentencePieceModel
from tenderfx.llm.ragged import RaggedArray
from tenderfx.llm.tasks import map_in_slices, read_model_file, make_struct_array

# Use large slices because each distinct word is looked up once per slice.
SLICE_BYTES = 1024**2


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode ``text`` into a ``piece_ids`` column; null or empty texts produce an empty array.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """

    def encode(model: SentencePieceModel, texts: pa.Array) -> pa.Array:
        return make_struct_array(piece_ids=model.encode(texts).to_lists())

    return _apply_model(
        documents, model_path, valid_text("text"), encode, "piece_ids array<int>"
    )


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    Null ids are skipped, a null array decodes to an empty string, and an out-of-vocabulary id
    raises an error.
    """

    def decode(model: SentencePieceModel, ids: pa.Array) -> pa.Array:
        return make_struct_array(decoded=model.decode(RaggedArray.of_lists(ids)))

    return _apply_model(
        rows, model_path, array_compact("piece_ids"), decode, "decoded string"
    )


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` and the round-tripped ``decoded`` text in a single Python UDF pass."""

    def round_trip(model: SentencePieceModel, texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return make_struct_array(piece_ids=ids.to_lists(), decoded=model.decode(ids))

    schema = "piece_ids array<int>, decoded string"
    return _apply_model(documents, model_path, valid_text("text"), round_trip, schema)


def _apply_model(
    rows: DataFrame,
    model_path: str,
    column: Column,
    func: Callable[[SentencePieceModel, pa.Array], pa.Array],
    schema: str,
) -> DataFrame:
    spark = rows.sparkSession
    serialized = read_model_file(spark, model_path)
    _load_model(serialized)
    broadcast_model = spark.sparkContext.broadcast(serialized)

    def apply_to_slice(values: pa.Array) -> pa.Array:
        return func(_load_model(broadcast_model.value), values)

    return extend(
        rows, map_in_slices(spark, column, apply_to_slice, schema, SLICE_BYTES)
    )


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> SentencePieceModel:
    return SentencePieceModel(serialized)

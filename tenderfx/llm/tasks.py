"""Helpers for running this package's vectorized code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tenderfx.llm.ragged import slice_by_weight
from tenderfx.sources.storage import create_application_dir, write_file

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2
# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors once per context, and set the Arrow batch size limit if unset."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, source in _iter_source_files(files("tenderfx"), "tenderfx"):
            archive.writestr(name, source)
    path = f"{create_application_dir(spark, 'code')}/tenderfx-tasks.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to each partition using ``mapInArrow``."""
    _prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function from this package to each group; the caller must bound the group size."""
    _prepare_session(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(pa.concat_batches(group.to_batches()))])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_columns(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply a function from this package to the given columns as an Arrow UDF."""
    _prepare_session(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_unused_memory()
        return result

    # Mark as nondeterministic so the optimizer does not duplicate the call in filters on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def _slice_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(length_func(values).fill_null(0).to_numpy(), limit)


def map_in_slices(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a text or list column in slices of about ``slice_size`` bytes or elements."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in _slice_by_size(values, slice_size)]
        )

    return map_columns(spark, apply_in_slices, return_type, column)


def iter_keyed_slices(batches: Batches, limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """Yield ``(*keys, values)`` slices of about ``limit`` bytes or elements of the last column."""
    for batch in batches:
        *keys, values = batch.columns
        for chunk in _slice_by_size(values, limit):
            yield *(key[chunk].to_numpy() for key in keys), values[chunk]


def make_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build an Arrow record batch from the given columns."""
    return pa.RecordBatch.from_pydict(columns)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return make_record_batch(**fields).to_struct_array()


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a file's bytes from a local path or from any URI that Spark supports."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()

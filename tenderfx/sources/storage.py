"""Scratch directories and atomic output publishing on the cluster's shared file system."""

import posixpath
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderfx-"))
    return sc.getCheckpointDir()


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to the equivalent PyArrow URI."""
    return re.sub("^s3[an]:", "s3:", quote(hadoop_path, safe=":/@"))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """List paths under ``folder`` that match a glob, including hidden files that Spark skips."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(glob_path) or [])


def _create_scoped_dir(
    spark: SparkSession, purpose: str, scope: ExitStack | None
) -> tuple[str, Callable[[], object]]:
    """Create a directory deleted on scope exit; return its path and an early-cleanup callback."""
    path = make_dir(
        spark, f"{_get_checkpoint_dir(spark)}/tenderfx-{purpose}-{uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    cleanup = partial(fs.delete, hadoop_path, True)
    if scope:
        scope.callback(cleanup)
    else:
        fs.deleteOnExit(hadoop_path)
    return path, cleanup


def create_application_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder inside ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _create_scoped_dir(spark, purpose, None)[0]


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new, uniquely named folder inside ``spark.checkpoint.dir``.

    That new folder, and nothing around it, is removed at the end of the enclosing
    ``scratch_scope`` or, outside of one, when the application ends.
    """
    return _create_scoped_dir(spark, purpose, _SCRATCH_SCOPE.get())[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit. No result may depend on them afterwards."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table so it can be reused without recomputation.

    Unlike a cache, the table survives executor loss, truncates the lineage of iterative jobs,
    allows column pruning for each reader and gives the optimizer accurate size statistics.
    """
    if df in _CLEANUP_CALLBACKS:
        return df
    return materialize_step(df.sparkSession, lambda: df)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    folder, cleanup = _create_scoped_dir(spark, "step", _SCRATCH_SCOPE.get())
    with scratch_scope():
        df = step()
        df.write.parquet(f"{folder}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _CLEANUP_CALLBACKS[table] = cleanup
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only results of ``materialize`` are affected; other DataFrames are ignored.
    """
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _staging_path(spark: SparkSession, path: str) -> str:
    """Return a staging path for ``path``, which must not exist unless it is a previous output."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    markers = [
        hadoop_path.suffix(f"/{name}") for name in (PUBLISHED_MARKER, "_SUCCESS")
    ]
    if fs.exists(hadoop_path) and not any(map(fs.exists, markers)):
        raise FileExistsError(f"{path} exists and is not an earlier output")
    return _unique_sibling_path(path, "_staging")


def _unique_sibling_path(path: str, folder: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, folder, f"{name}-{uuid4().hex}")


def _commit_staged_output(spark: SparkSession, staged: str, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _move(spark, path, _unique_sibling_path(path, "_replaced"))
    _move(spark, staged, path)
    fs.createNewFile(hadoop_path.suffix(f"/{PUBLISHED_MARKER}"))


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to ``path`` so that an interrupted job never leaves partial or mixed output there.

    Data is written to a sibling ``_staging`` directory, renamed into place and committed with a
    marker file. Any previous output is kept under ``_replaced``, which Spark's readers skip.
    Anything else at the path is left untouched and raises ``FileExistsError``.
    """
    staging_path = _staging_path(spark, path)
    writer.save(staging_path)
    _commit_staged_output(spark, staging_path, path)


def publish_partitions(
    spark: SparkSession, writer: DataFrameWriter, path: str, column: str
) -> dict[str, Callable[[], object]]:
    """Publish output partitioned by ``column`` and return a delete callback per partition path."""
    publish(spark, writer.partitionBy(column), path)
    partitions = {
        partition: _resolve_hadoop_path(spark, partition)
        for partition in glob_paths(spark, path, f"{column}=*")
    }
    return {
        partition: partial(fs.delete, hadoop_path, True)
        for partition, (fs, hadoop_path) in partitions.items()
    }


def publish_split(df: DataFrame, path_index: Column, paths: Sequence[str]) -> None:
    """Compute ``df`` once and publish each row to the Parquet table at ``paths[path_index]``."""
    spark = df.sparkSession
    staging_path, *_ = [_staging_path(spark, path) for path in paths]
    df.withColumn("_table", path_index).write.partitionBy("_table").parquet(
        staging_path
    )
    for index, path in enumerate(paths):
        partition = f"_table={index}"
        if any(glob_paths(spark, staging_path, partition)):
            write_file(spark, f"{staging_path}/{partition}/_SUCCESS", b"")
        else:
            df.limit(0).write.parquet(f"{staging_path}/{partition}")
        _commit_staged_output(spark, f"{staging_path}/{partition}", path)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return True if ``publish`` completed for this path."""
    fs, marker = _resolve_hadoop_path(spark, f"{path}/{PUBLISHED_MARKER}")
    return fs.exists(marker)


def list_published_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the published directories directly under ``parent``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{PUBLISHED_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]

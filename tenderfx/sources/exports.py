"""Read publishers' CSV exports from a folder or from the archive table of deliveries.

The readers return *chunks*: rows with ``file_id``, ``source_file``, the file's ``header`` and an
array of its ``records``, all as unparsed text. A small file is one chunk; a large file is split
into many. Each chunk includes its own header, so a single scan handles any number of different
headers. ``operators.stacking`` parses the chunks into a table.
"""

import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from tenderfx.functions import csv_text
from tenderfx.operators.sizes import planned_bytes
from tenderfx.sources.large_csv import split_into_chunks
from tenderfx.sources.storage import arrow_uri, make_dir, glob_paths, write_file

EXPORT_SUFFIX = "main.csv"
MAX_WHOLE_FILE_BYTES = 64 * 1024**2

# Directory layout for unpacked deliveries, chosen to stay within common file system limits.
UNPACKED_MARKER = "_DELIVERIES"
DELIVERIES_PER_FOLDER = 10_000
MAX_PATH_SEGMENT_LENGTH = 200
_UNPACKED_PATH_PATTERN = r"/(-?\d+)~((?:[^/+]*+\+/)*+[^/+]*+)\z"


def is_main_export() -> Column:
    """Return True for deliveries that contain tenders rather than awards, backups, etc."""
    return col("file_name").endswith(EXPORT_SUFFIX)


def read_exports(
    spark: SparkSession, source: str | DataFrame, suffix: str = EXPORT_SUFFIX
) -> DataFrame:
    """Read files matching ``suffix`` (default: main exports) from a folder or deliveries table."""
    if isinstance(source, str):
        return read_export_folder(spark, source, suffix)
    return read_deliveries(source, suffix)


def read_deliveries(deliveries: DataFrame, suffix: str = EXPORT_SUFFIX) -> DataFrame:
    """Read files matching ``suffix`` (default: main exports) from a deliveries table or stream."""
    exports = deliveries.where(col("file_name").endswith(suffix))
    return exports.select(
        "file_id", col("file_name").alias("source_file"), *_chunk_columns("csv_text")
    )


def read_export_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = EXPORT_SUFFIX,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read files matching ``suffix`` from a folder, recursively if the path ends in ``/**``.

    Files up to ``max_whole_file_bytes`` are read whole; larger files are split across tasks.
    ``file_id`` is null unless the files were written by ``unpack_deliveries``.
    """
    root = folder.removesuffix("/**")
    read_options = {
        "pathGlobFilter": f"*{suffix}",
        "recursiveFileLookup": root != folder,
    }
    files = spark.read.load(root, "binaryFile", **read_options)
    is_small = col("_metadata.file_size") <= max_whole_file_bytes
    whole_files = files.where(is_small).select(
        col("_metadata.file_path").alias("path"), "content"
    )
    whole_files = _coalesce_small_files(whole_files)
    is_unpacked = any(glob_paths(spark, root, UNPACKED_MARKER))
    if not is_unpacked and (
        hidden_paths := list(
            _list_underscore_files(spark, root, suffix, root != folder)
        )
    ):
        whole_files = whole_files.union(_read_files_directly(spark, hidden_paths))
    chunks = whole_files.select("path", *_chunk_columns(col("content").cast("string")))
    if not files.where(~is_small).isEmpty():
        lines = spark.read.text(root, lineSep="\n", **read_options)
        chunks = chunks.unionByName(split_into_chunks(lines.where(~is_small)))
    return chunks.select(
        *_file_metadata_columns(col("path"), is_unpacked), "header", "records"
    )


def unpack_deliveries(
    deliveries: DataFrame, folder: str, suffixes: Sequence[str] = (EXPORT_SUFFIX,)
) -> str:
    """Write deliveries matching ``suffixes`` as files and return the path for ``read_exports``.

    File names are not unique and may contain any character, so each file is stored as
    ``<file_id>~<percent-encoded name>``. Long names are split into subfolders with ``+/``. Tasks
    write to a hidden temporary file and then rename it, so a failed or retried task never exposes
    a partial file to readers.
    """
    uri = arrow_uri(make_dir(deliveries.sparkSession, folder))

    def build_relative_path(file_id: int, name: str) -> str:
        suffix = next(filter(name.endswith, suffixes))
        encoded = quote(name.removesuffix(suffix), safe="")
        segments = [
            encoded[i : i + MAX_PATH_SEGMENT_LENGTH]
            for i in range(0, len(encoded), MAX_PATH_SEGMENT_LENGTH)
        ]
        return f"{file_id // DELIVERIES_PER_FOLDER}/{file_id}~{'+/'.join(segments)}{suffix}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            ids, names = batch["file_id"].to_pylist(), batch["file_name"].to_pylist()
            paths = [f"{root}/{name}" for name in map(build_relative_path, ids, names)]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, text in zip(paths, batch["csv_text"]):
                temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, path)
            yield batch.select(["file_id"])

    matches_suffix = reduce(or_, map(col("file_name").endswith, suffixes))
    exports = deliveries.where(matches_suffix).select(
        "file_id", "file_name", "csv_text"
    )
    exports.mapInArrow(write_files, "file_id long").write.format("noop").mode(
        "append"
    ).save()
    if not any(glob_paths(deliveries.sparkSession, folder, UNPACKED_MARKER)):
        write_file(deliveries.sparkSession, f"{folder}/{UNPACKED_MARKER}", b"")
    return f"{folder}/**"


def can_unpack_to(folder_uri: str) -> bool:
    """Return True if the folder exists and PyArrow, which writes the files, can access it."""
    try:
        fs, path = FileSystem.from_uri(arrow_uri(folder_uri))
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_underscore_files(
    spark: SparkSession, root: str, suffix: str, is_recursive: bool
) -> Iterator[str]:
    """Yield exports whose names start with ``_``, which Spark's readers skip as metadata files."""
    dir_pattern = ""
    while True:
        yield from glob_paths(spark, root, f"{dir_pattern}_*{suffix}")
        dir_pattern += "[^_.]*/"
        if not is_recursive or not any(glob_paths(spark, root, f"{dir_pattern}*")):
            return


def _read_files_directly(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read whole files with PyArrow on the executors, returning ``path`` and ``content``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_stream(path) as stream:
                yield pa.record_batch({"path": [uri], "content": [stream.read()]})

    paths_df = spark.createDataFrame(pa.table({"path": list(map(arrow_uri, paths))}))
    return paths_df.mapInArrow(read_files, "path string, content binary")


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce a scan of small files into larger partitions without a shuffle.

    Spark creates a task for every few files, however small, and each would write its own file.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(planned_bytes(files) // MAX_WHOLE_FILE_BYTES, cores))


def _chunk_columns(text: Column | str) -> list[Column]:
    return [
        csv_text.extract_header_record(text).alias("header"),
        csv_text.records(text, 1).alias("records"),
    ]


def _file_metadata_columns(uri: Column, is_unpacked: bool) -> list[Column]:
    """Extract ``file_id`` and ``source_file`` from a file URI."""
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    if is_unpacked:
        file_id = regexp_extract(path, _UNPACKED_PATH_PATTERN, 1)
        name = url_decode(
            replace(regexp_extract(path, _UNPACKED_PATH_PATTERN, 2), lit("+/"))
        )
    else:
        file_id = lit(None)
        name = substring_index(path, "/", -1)
    return [file_id.cast("long").alias("file_id"), name.alias("source_file")]

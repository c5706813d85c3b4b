"""Read and write WARC (web archive) files as DataFrames of payload chunks.

Each row holds one chunk of a record's payload and is keyed by ``record_id`` and ``chunk_no``.
File I/O is streamed and digests are computed incrementally, so row size stays bounded regardless
of record size. Tasks open files through PyArrow, so the directory must be accessible to PyArrow
on every executor: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    format_string,
    greatest,
    length,
    lit,
    map_filter,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderfx.llm.frames import (
    join_results,
    with_surrogate_key,
    raw_text,
    persist_to_scratch,
)
from tenderfx.llm.tasks import BATCH_BYTES, Batches, make_record_batch, map_batches
from tenderfx.llm.warc_format import Chunk, parse_chunks, serialize_chunks
from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import (
    arrow_uri,
    make_dir,
    glob_paths,
    scratch_scope,
    write_file,
)

CHUNK_BYTES = 1024**2
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, headers map<string, string>, "
    "http_head binary, data binary, bytes_so_far long, sha256_so_far string, "
    "digest_matches boolean"
)
# Values defined by the WARC 1.1 specification.
HTTP_RESPONSE_TYPE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITTEN_COLUMNS = "record_id", "chunk_no", "is_last", "headers", "http_head", "data"
_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_OVERHEAD_BYTES = 2048


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory's ``*.warc`` and ``*.warc.gz`` files into a ``CHUNK_SCHEMA`` DataFrame.

    Header names are lowercased. A record's first chunk holds the HTTP headers, and its last chunk
    reports whether the declared payload digest matches. Corrupt files raise an error.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)))

    def read_partition(batches: Batches) -> Batches:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        chunks = chain.from_iterable(
            _read_file_chunks(path, chunk_bytes) for path in paths
        )
        for chunk_batch in _batch_chunks_by_size(chunks):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk_batch, row_type))

    paths_df = reader.load(folder).select(col("_metadata.file_path").alias("path"))
    return map_batches(paths_df, read_partition, CHUNK_SCHEMA)


def read_records(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per record, with the size and SHA-256 computed from its full payload.

    Revisit records take both values from the record they refer to, or get nulls if that record is
    not in the directory.
    """
    headers = col("headers")
    records_df = persist_to_scratch(
        read_chunks(spark, folder, chunk_bytes)
        .where("is_last")
        .select(
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-refers-to"].alias("original_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
            "digest_matches",
        )
    )
    payload_cols = "payload_bytes", "payload_digest"
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*payload_cols)
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = (
        non_revisits_df.select(
            col("record_id").alias("original_id"), "page_id", *payload_cols
        )
        .withColumnRenamed("page_id", "refers_to")
        .join(revisits_df.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    resolved_df = lookup_join(revisits_df, originals_df, ["original_id"])
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "original_id"
    )


def write_chunks(chunks_df: DataFrame, folder: str) -> None:
    """Write the chunks of complete records, given in any order, to a new or empty directory."""
    partitioned_df = chunks_df.select(*_WRITTEN_COLUMNS).repartition("record_id")
    _write_sorted_chunks(
        partitioned_df.sortWithinPartitions("record_id", "chunk_no"), folder
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID (nulls last) is written as a response and the rest, including duplicate rows, as revisits.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and control characters
    are stripped from URLs. Extra columns are ignored, and empty input produces no archive.
    """
    with scratch_scope():
        payload = raw_text("row.html")
        keyed_df = with_surrogate_key(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).select("key", "row.page_id", "row.url", payload.alias("payload"))
        hashed_df = keyed_df.withColumns(
            {"size": length("payload"), "digest": sha2("payload", 256)}
        )
        flagged_df = join_results(
            hashed_df, _find_revisits(hashed_df.where(col("size") >= min_revisit_bytes))
        )
        records_df = flagged_df.select(
            _record_id("key").alias("record_id"),
            _page_headers(captured_at or datetime.now(UTC)).alias("headers"),
            _http_head().alias("http_head"),
            _stored_payload().alias("payload"),
        )
        _write_sorted_chunks(_split_into_chunks(records_df, chunk_bytes), folder)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to the key of its ``original``."""
    digests_df = persist_to_scratch(pages.select("key", "digest"))
    originals_df = digests_df.groupBy("digest").agg(
        F.min("key").alias("original"), count("*").alias("n")
    )
    duplicates_df = lookup_join(
        digests_df, originals_df.where(col("n") > 1), ["digest"], "inner"
    )
    return duplicates_df.where(col("key") != col("original")).select("key", "original")


def _record_id(key: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    sha1_hex = sha1(concat_ws("/", key, "digest"))
    uuid = regexp_replace(
        sha1_hex, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "$1-$2-8$3-8$4-$5"
    )
    return concat(lit("<urn:uuid:"), uuid, lit(">"))


def _http_head() -> Column:
    return format_string(_HTTP_HEAD_TEMPLATE, "size").cast("binary")


def _stored_payload() -> Column:
    return when(col("original").isNull(), col("payload")).otherwise(lit(b""))


def _page_headers(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    url = replace(regexp_replace("url", r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    fields = {
        "warc-type": when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": _record_id("key"),
        "warc-date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "warc-target-uri": coalesce(url, lit("about:blank")),
        "warc-payload-digest": concat(lit("sha256:"), "digest"),
        "warc-profile": when(is_revisit, REVISIT_PROFILE),
        "warc-refers-to": when(is_revisit, _record_id("original")),
        "page-id": col("page_id"),
        "content-type": lit(HTTP_RESPONSE_TYPE),
        "content-length": length(_http_head()).cast("long") + length(_stored_payload()),
    }
    entries = ((lit(name), value.cast("string")) for name, value in fields.items())
    return map_filter(create_map(*chain(*entries)), lambda _, value: value.isNotNull())


def _split_into_chunks(records_df: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
    exploded_df = records_df.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    )
    start = (col("chunk_no") * chunk_bytes + 1).cast("int")
    return exploded_df.withColumns(
        {
            "is_last": col("chunk_no") == last_chunk_no,
            "data": substring("payload", start, chunk_bytes),
        }
    )


def _write_sorted_chunks(chunks_df: DataFrame, folder: str) -> None:
    """Write one archive per partition, renaming it on completion so that task retries are safe."""
    spark = chunks_df.sparkSession
    uri = make_dir(spark, folder)
    if any(glob_paths(spark, uri)):
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Batches) -> Batches:
        task_context = TaskContext.get()
        fs, root = FileSystem.from_uri(arrow_uri(uri))
        file_name = f"part-{task_context.partitionId():06}.warc.gz"
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            for compressed_bytes in serialize_chunks(
                chain([first_row], rows), GZIP_LEVEL
            ):
                file.write(compressed_bytes)
        fs.move(temp_path, f"{root}/{file_name}")
        yield make_record_batch(name=[file_name])

    map_batches(
        chunks_df.select(*_WRITTEN_COLUMNS), write_partition, "name string"
    ).count()
    write_file(spark, f"{uri}/_SUCCESS", b"")


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    fs, path = FileSystem.from_uri(arrow_uri(unquote(uri)))
    with fs.open_input_stream(path, compression=None) as file:
        decompressed = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
        try:
            yield from parse_chunks(
                io.BufferedReader(decompressed, CHUNK_BYTES), chunk_bytes
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _batch_chunks_by_size(chunks: Iterator[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + len(chunk.http_head) + _ROW_OVERHEAD_BYTES
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

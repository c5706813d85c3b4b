"""Tests for reading and writing WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib

import pytest
from pyspark import TaskContext

from tenderfx.llm import warc
from tenderfx.llm.queries import warc_round_trip
from tenderfx.llm.warc_format import parse_chunks
from tests.helpers import assert_rows_equal, assert_tables_equal, rows, run_sql
from tests.llm import corpora

PAGE_SCHEMA = "page_id long, url string, html string"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, no_broadcast
):
    long_text = corpora.generate_text("long", 30_000)
    nested_record = record(b"x" * 90, "WARC-Type: response").decode()
    pages = [
        (9, "http://a/ b\r\nWARC-Type: x", "é" * 50, 2),
        (2, None, "é" * 50, None),
        (None, "", "é" * 50, 2),
        (3, "u", "x" * 99, None),
        (4, "u", "x" * 99, None),
        (5, "u", None, None),
        (6, "u", "", None),
        (7, "u", nested_record, None),
        (8, "u", long_text, None),
        (8, "u", long_text, 8),
    ]
    pages_df = corpora.with_conflicting_columns(
        spark.createDataFrame([p[:3] for p in pages], PAGE_SCHEMA)
    )
    warc.write_pages(pages_df, f"{tmp_path}/my archives", chunk_bytes=1000)

    records_df = warc.read_records(spark, f"{tmp_path}/my archives", chunk_bytes=777)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    payloads = [
        (n, (html or "").encode(), refers_to) for n, _, html, refers_to in pages
    ]
    assert_rows_equal(
        rows(records_df, *columns),
        [
            (n, len(p), sha256(p), "revisit" if refers_to else "response", refers_to)
            for n, p, refers_to in payloads
        ],
    )
    digest_checks = set(rows(records_df, "record_type", "digest_matches"))
    assert digest_checks == {("response", True), ("revisit", None)}


def test_each_record_is_a_standard_gzip_member(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a/", "<p>é"), (2, "http://b/", "")], PAGE_SCHEMA
    )
    warc.write_pages(pages_df.coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    header, _, body = (
        zlib.decompressobj(31).decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    )
    version, *fields = header.decode().split("\r\n")
    assert version == "WARC/1.1" and body.endswith("\r\n\r\n<p>é\r\n\r\n".encode())
    assert {"WARC-Target-URI: http://a/", f"Content-Length: {len(body) - 4}"} < set(
        fields
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, str(tmp_path))


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    payload = bytes(range(256)) * 4
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    digest_header = f"WARC-Payload-Digest: sha1:{digest}"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/foreign.warc").write_bytes(
        record(payload, "warc-record-id: <1>", digest_header, "Note: folded", " line")
        + record(b"tampered", "WARC-Record-ID: <2>", digest_header)
    )
    chunks_df = warc.read_chunks(spark, f"{tmp_path}/in", chunk_bytes=512)
    columns = (
        "record_id",
        "chunk_no",
        "is_last",
        "data",
        "sha256_so_far",
        "digest_matches",
    )
    assert rows(chunks_df, *columns) == [
        ("<1>", 0, False, payload[:512], sha256(payload[:512]), None),
        ("<1>", 1, True, payload[512:], sha256(payload), True),
        ("<2>", 0, True, b"tampered", sha256(b"tampered"), False),
    ]
    assert chunks_df.first().headers["note"] == "folded line"

    warc.write_chunks(chunks_df.repartition(3), f"{tmp_path}/out")
    assert_tables_equal(
        warc.read_chunks(spark, f"{tmp_path}/out", chunk_bytes=512), chunks_df
    )


def test_large_record_is_streamed_with_bounded_memory():
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(record(bytes(64 * 1024**2)), 1))
    )
    tracemalloc.start()
    n_bytes = sum(len(chunk.data) for chunk in parse_chunks(stream, 64 * 1024))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 * 1024**2 and peak < 2 * 1024**2


@pytest.mark.parametrize(
    "data", [b"junk\r\n", record(b"x" * 50)[:-20], record(b"")[:15], b"WARC/1\n\n"]
)
def test_corrupt_archive_raises(data):
    with pytest.raises(ValueError):
        list(parse_chunks(io.BytesIO(data), 16))


def test_write_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    original_serialize = warc.serialize_chunks

    def fail_first_attempt(chunks, level):
        for n, serialized in enumerate(original_serialize(chunks, level)):
            if n == 20 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield serialized

    monkeypatch.setattr(warc, "serialize_chunks", fail_first_attempt)
    pages_df = spark.range(0, 40, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    warc.write_pages(pages_df, str(tmp_path))
    assert_rows_equal(
        rows(warc.read_records(spark, str(tmp_path)), "page_id"),
        rows(pages_df, "page_id"),
    )


def test_handles_empty_input(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_records(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        warc_round_trip(spark, sample_dir), run_sql("warc_round_trip", sample_dir)
    )

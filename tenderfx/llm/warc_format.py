"""Streaming WARC 1.1 parser and serializer that holds chunks in memory, not whole records."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
# A header section longer than this indicates a corrupt file.
MAX_HEAD_BYTES = 4 * 1024**2


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative byte count and digest up to its end."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    sha256_so_far: str
    digest_matches: bool | None


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to ``max_bytes``."""
    raw_headers = bytearray()
    while line := stream.readline(min(max_bytes, MAX_HEAD_BYTES) - len(raw_headers)):
        raw_headers += line
        if line in (b"\r\n", b"\n"):
            return bytes(raw_headers)
    if len(raw_headers) < max_bytes:
        raise ValueError("a header section does not end")
    return bytes(raw_headers)


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining folded lines and repeats."""
    fields, name = {}, None
    for line in raw_headers.decode(errors="replace").strip().split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_matches(declared_digest: str, digest: bytes) -> bool:
    """Return whether the hex- or Base32-encoded ``declared_digest`` matches ``digest``."""
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return declared_digest.lower().rstrip("=") in encoded_digests


def _read_record_chunks(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    if not headers.get("content-length", "").isdigit():
        raise ValueError("a record has no valid Content-Length")
    size = int(headers["content-length"])
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = _read_head(stream, size) if is_http else b""
    size -= len(http_head)

    # Skip verification for revisits: they declare the digest of a payload stored elsewhere.
    is_revisit = headers.get("warc-type") == "revisit"
    digest_header = "" if is_revisit else headers.get("warc-payload-digest", "")
    algorithm, _, declared_digest = (
        digest_header.lower().replace("-", "").partition(":")
    )
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    hashers = {
        name: hashlib.new(name) for name in ["sha256", *[algorithm] * can_verify]
    }

    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, size)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise ValueError("a record is shorter than its Content-Length")
        for hasher in hashers.values():
            hasher.update(data)
        should_verify = can_verify and stop == size
        yield Chunk(
            record_id=headers.get("warc-record-id"),
            chunk_no=chunk_no,
            is_last=stop == size,
            headers=headers,
            http_head=b"" if chunk_no else http_head,
            data=data,
            bytes_so_far=stop,
            sha256_so_far=hashers["sha256"].hexdigest(),
            digest_matches=(
                _digest_matches(declared_digest, hashers[algorithm].digest())
                if should_verify
                else None
            ),
        )


def parse_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Parse an uncompressed WARC stream into chunks. An empty payload yields one empty chunk."""
    while line := stream.readline(MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            headers = _parse_fields(_read_head(stream, MAX_HEAD_BYTES + 1))
            yield from _read_record_chunks(stream, headers, chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a record but found {line[:40]!r}")


def _canonicalize_field_name(name: str) -> str:
    """Return a header name in its canonical capitalization, such as ``WARC-Target-URI``."""
    parts = name.lower().split("-")
    return "-".join(
        p.upper() if p in ("warc", "uri", "id", "ip") else p.title() for p in parts
    )


def serialize_chunks(chunks: Iterable[dict], level: int) -> Iterator[bytes]:
    """Serialize chunks as one gzip member per record.

    Each record's chunks must be contiguous and in order.
    """
    compressor, expected_key = None, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"chunks are missing or repeated near record {chunk['record_id']}"
            )
        if not expected_key:
            compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
            header_lines = "".join(
                f"{_canonicalize_field_name(name)}: {value}\r\n"
                for name, value in chunk["headers"]
            )
            yield compressor.compress(
                VERSION_LINE + header_lines.encode() + b"\r\n" + chunk["http_head"]
            )
        yield compressor.compress(chunk["data"])
        expected_key = (
            None if chunk["is_last"] else (chunk["record_id"], chunk["chunk_no"] + 1)
        )
        if not expected_key:
            yield compressor.compress(RECORD_END) + compressor.flush()
    if expected_key:
        raise ValueError(f"the last chunk of record {expected_key[0]} is missing")

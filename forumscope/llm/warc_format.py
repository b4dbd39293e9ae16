"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record at byte ``offset``, with lowercase header names and ``error`` set if invalid."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block length and digest and omitting null headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


class _GzipMemberReader:
    """Reader that lazily decompresses the gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO, pending: bytes) -> None:
        self.pending = pending
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self.pending or self._stream.read(READ_BYTES)
        if not compressed:
            raise ValueError("the file ends inside a record")
        self._inflated += self._inflater.decompress(compressed, 4 * READ_BYTES)
        self.pending = self._inflater.unused_data or self._inflater.unconsumed_tail
        return True

    def read(self, size: int) -> bytes:
        while len(self._inflated) < size and self._inflate():
            pass
        chunk = bytes(self._inflated[:size])
        del self._inflated[:size]
        return chunk

    def read_head(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header does not end")
        return self.read(end + len(_BLANK_LINE))[:end]


def _matches_digest(digest_header: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. Return True if no digest is given."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected in (digest.hex(), base32_digest, base32_digest.rstrip("="))


def _parse_record(member: _GzipMemberReader, offset: int) -> Record:
    header_text = member.read_head().decode(errors="replace")
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    pairs = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC version or Content-Length")
    block = member.read(int(headers["content-length"]))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("Content-Length does not fit the record")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(headers.get("warc-block-digest"), block):
        return Record(offset, headers, payload, "the block digest does not match")
    # Skip the payload check for revisits: their digest refers to another record's payload.
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers)
    if not _matches_digest(headers.get("warc-payload-digest"), payload):
        return Record(offset, headers, payload, "the payload digest does not match")
    return Record(offset, headers, payload)


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` to the next gzip magic number and return the bytes read from there."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[-len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding one in memory at a time.

    A corrupt member yields an error-only record, and reading resumes at the next member.
    """
    pending = b""
    while pending := pending or stream.read(READ_BYTES):
        offset = stream.tell() - len(pending)
        member = _GzipMemberReader(stream, pending)
        try:
            record, pending = _parse_record(member, offset), member.pending
        except (ValueError, zlib.error) as error:
            record, pending = Record(offset, error=str(error)), _seek_next_member(
                stream, offset + 1
            )
        yield record

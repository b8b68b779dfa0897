"""Encode and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES, _MAX_HEADER_BYTES = 1 << 15, 1 << 22


@dataclass
class WarcRecord:
    """A record parsed at a byte `offset` in an archive. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (`sha1:<base32>`)."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding the block digest and length and omitting None headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([raw_header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP,
    )


class WarcRecordReader:
    """Sequential archive reader that holds one record in memory at a time.

    A corrupt record is yielded with `error` set, and reading resumes at the next valid gzip member.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""

    def __iter__(self) -> Iterator[WarcRecord]:
        is_resyncing = False
        while self._has_input():
            record = WarcRecord(self._stream.tell() - len(self._unread))
            try:
                record.error = _parse_record(self._inflate_member(), record)
            except (zlib.error, EOFError) as exc:
                record.error = "truncated" if isinstance(exc, EOFError) else "bad_gzip"
                self._find_member(record.offset + 1)
                if not is_resyncing:
                    yield record
                is_resyncing = True
            else:
                is_resyncing = False
                yield record

    def _has_input(self) -> bool:
        self._unread = self._unread or self._stream.read(_CHUNK_BYTES)
        return bool(self._unread)

    def _inflate_member(self) -> Iterator[bytes]:
        inflater = zlib.decompressobj(_GZIP)
        while not inflater.eof:
            if not self._has_input():
                raise EOFError
            yield inflater.decompress(self._unread, _CHUNK_BYTES)
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )

    def _find_member(self, offset: int) -> None:
        self._stream.seek(offset)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._stream.read(_CHUNK_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._unread = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _parse_record(chunks: Iterator[bytes], record: WarcRecord) -> str | None:
    """Consume a gzip member's chunks to populate `record`. Return an error code, or None if valid."""
    data = bytearray()
    while _HEADER_TERMINATOR not in data and len(data) < _MAX_HEADER_BYTES:
        if (chunk := next(chunks, None)) is None:
            break
        data += chunk
    raw_header, _, data = data.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    record.headers = {name.strip().lower(): value.strip() for name, _, value in fields}

    raw_length = record.headers.get("content-length", "")
    is_valid_header = (
        version.startswith("WARC/") and raw_length.isdecimal() and len(raw_length) < 20
    )
    length = int(raw_length) if is_valid_header else 0
    # Decompress the whole member to validate it, but stop buffering past the declared length.
    for chunk in chunks:
        if len(data) <= length + len(_HEADER_TERMINATOR):
            data += chunk
    if not is_valid_header:
        return "bad_header"
    if data[length:] != _HEADER_TERMINATOR:
        return "bad_length"

    block = bytes(data[:length])
    is_http = record.headers.get("content-type", "").startswith("application/http")
    record.payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    if not _verify_digest(record.headers.get("warc-block-digest"), block):
        return "bad_block_digest"
    has_payload = record.headers.get("warc-type") != "revisit"
    if has_payload and not _verify_digest(
        record.headers.get("warc-payload-digest"), record.payload
    ):
        return "bad_payload_digest"
    return None


def _verify_digest(expected_digest: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest matches the data. A missing digest counts as valid."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())

"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 24


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    return b"".join([CRLF.join([b"WARC/1.1", *lines]), BLANK_LINE, block, BLANK_LINE])


@dataclass
class WarcRecord:
    """A parsed record or read error at an archive offset. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a gzip member cannot be decompressed or parsed as a WARC record."""


class _ArchiveReader:
    """A chunked reader for compressed input, with a pushback buffer for unconsumed bytes."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unused = b""
        self.offset = 0

    def take(self) -> bytes:
        chunk, self._unused = self._unused or self._stream.read(_CHUNK_BYTES), b""
        self.offset += len(chunk)
        return chunk

    def give_back(self, unconsumed: bytes) -> None:
        self._unused = unconsumed + self._unused
        self.offset -= len(unconsumed)

    def find_member(self) -> bool:
        """Advance to the next gzip magic number, and return whether one was found."""
        tail = b""
        while chunk := self.take():
            chunk = tail + chunk
            if (start := chunk.find(_GZIP_MAGIC)) >= 0:
                self.give_back(chunk[start:])
                return True
            tail = chunk[1 - len(_GZIP_MAGIC) :]
        return False


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. zlib checks its CRC at the end."""

    def __init__(self, archive: _ArchiveReader):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            chunk = self._archive.take()
            try:
                content = inflater.decompress(chunk, len(buffer))
            except zlib.error as error:
                # The next member may start inside this chunk.
                self._archive.give_back(chunk[1:])
                raise _CorruptRecordError("broken gzip member") from error
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._archive.give_back(unconsumed)
            if not (chunk or content or inflater.eof):
                raise _CorruptRecordError("truncated gzip member")
        buffer[: len(content)] = content
        return len(content)


def _read_headers(member: BinaryIO) -> dict[str, str]:
    if not member.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        raise _CorruptRecordError("no WARC version line")
    headers, name = {}, None
    while (line := member.readline(_MAX_LINE_BYTES)) != CRLF:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise _CorruptRecordError("malformed header")
        name = name.lower()
        headers[name] = value.strip()
    return headers


def _read_block(member: BinaryIO, content_length: str) -> bytes:
    """Read the block in chunks, so an incorrect Content-Length cannot over-allocate memory."""
    if not (content_length.isdecimal() and len(content_length) < 20):
        raise _CorruptRecordError("no valid Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := member.read(min(remaining, 1 << 20))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or member.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("Content-Length does not frame the block")
    return b"".join(chunks)


def _digest_matches(digest: str | None, content: bytes) -> bool:
    """Verify an `algorithm:value` digest in base32 or hex. A missing digest passes."""
    if digest is None:
        return True
    label, _, expected = digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    expected = expected.upper().rstrip("=")
    return expected == actual.hex().upper() or expected == base64.b32encode(
        actual
    ).decode().rstrip("=")


def _read_record(member: BinaryIO, offset: int) -> WarcRecord:
    headers = _read_headers(member)
    block = _read_block(member, headers.get("content-length", ""))
    is_http = headers.get("content-type", "").startswith("application/http")
    record = WarcRecord(
        offset, headers, block.partition(BLANK_LINE)[2] if is_http else block
    )
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.problem = "block digest does not match"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.problem = "payload digest does not match"
    return record


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding one in memory at a time.

    Corruption is reported as a record with `problem` set, and reading resumes at the next member.
    """
    archive = _ArchiveReader(stream)
    is_corrupt = False
    while True:
        expected_offset = archive.offset
        found_member = archive.find_member()
        if archive.offset != expected_offset and not is_corrupt:
            yield WarcRecord(expected_offset, problem="bytes outside any gzip member")
        if not found_member:
            return
        offset, is_corrupt = archive.offset, False
        member = io.BufferedReader(_GzipMemberReader(archive), _CHUNK_BYTES)
        try:
            lookahead = member.peek(1)
            while lookahead:
                record = _read_record(member, offset)
                lookahead = member.peek(1)
                yield record
        except _CorruptRecordError as error:
            is_corrupt = True
            yield WarcRecord(offset, problem=str(error))

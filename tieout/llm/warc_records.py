"""Encode WARC records (ISO 28500) and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from typing import NamedTuple

MAX_BLOCK_BYTES = 1 << 30

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC))
_MEMBER_OR_RECORD_START_PATTERN = re.compile(
    _MEMBER_START_PATTERN.pattern + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_STEP_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_LOOK_BACK_BYTES = 1 << 20
_HELD_MEMBER_BYTES = 1 << 24


class WarcEntry(NamedTuple):
    """A byte range of a file: a valid record, or a quarantined range if ``problem`` is set.

    Entries inside a gzip member use that member's offset and length. Header names are lowercase.
    HTTP messages are split into head and payload; other blocks are stored entirely in ``payload``.
    """

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` as a WARC digest value (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record, as a gzip member if ``level`` is given. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


def recover_records(
    read_chunks: Callable[[int], Iterator[bytes]],
) -> Iterator[WarcEntry]:
    """Yield a file's valid records and the corrupt ranges between them, covering every byte.

    A record is valid if its gzip checksum, version line, headers, length, trailing blank line and
    digests pass validation. After a failure, scanning resumes at the next byte, looking for a gzip
    member or version line that starts a valid record. The file may be uncompressed, compressed per
    record or compressed as a whole; memory usage grows only with the largest record.

    A corrupt gzip member that starts with two valid records, as with whole-file compression, is
    decompressed as far as possible. Its records are then validated like those of an uncompressed
    file, without the checksum, and an entry at the member's offset reports the error.

    Args:
        read_chunks: Yields the file's bytes in non-empty chunks, starting at the given offset.
    """
    return _scan_entries(
        _RandomAccessReader(read_chunks), _MEMBER_OR_RECORD_START_PATTERN
    )


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _RandomAccessReader:
    """Buffered random access over a stream. Reading before the buffer reopens the stream."""

    def __init__(self, read_chunks: Callable[[int], Iterator[bytes]]):
        self._chunks_from = read_chunks
        self._restart(0)

    def read(self, offset: int, size: int) -> bytes:
        """Read ``size`` bytes at ``offset``, or fewer at the end of the stream."""
        if offset < self._start:
            self._restart(offset)
        while self._start + len(self._held) < offset + size and (
            chunk := next(self._chunks, b"")
        ):
            n_stale = min(
                max(0, offset - _LOOK_BACK_BYTES - self._start), len(self._held)
            )
            del self._held[:n_stale]
            self._start += n_stale
            self._held += chunk
        return bytes(self._held[offset - self._start : offset - self._start + size])

    def find(self, pattern: re.Pattern[bytes], offset: int) -> int:
        """Return the offset of the next match, or of EOF if none. Only supports short patterns."""
        while not (
            match := pattern.search(chunk := self.read(offset, 2 * _STEP_BYTES))
        ):
            if len(chunk) < 2 * _STEP_BYTES:
                return offset + len(chunk)
            offset += _STEP_BYTES
        return offset + match.start()

    def _restart(self, offset: int) -> None:
        self._start, self._held, self._chunks = (
            offset,
            bytearray(),
            self._chunks_from(offset),
        )


def _scan_entries(
    source: _RandomAccessReader, start_pattern: re.Pattern[bytes]
) -> Iterator[WarcEntry]:
    offset, gap = 0, None
    while prefix := source.read(offset, len(_GZIP_MAGIC)):
        read_entries = (
            _read_member
            if prefix == _GZIP_MAGIC and start_pattern.match(prefix)
            else _read_record
        )
        try:
            length, entries = read_entries(source, offset)
        except _CorruptRecordError as error:
            gap = gap or WarcEntry(offset, 0, str(error))
            offset = source.find(start_pattern, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _inflate(source: _RandomAccessReader, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the input offset reached so far.

    On error, retry with half the read size to recover everything before the failing byte.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    read_size = _STEP_BYTES
    while not decompressor.eof:
        if not (chunk := source.read(offset, read_size)):
            raise _CorruptRecordError("the gzip member is cut off")
        saved_state = decompressor.copy()
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            if read_size == 1:
                raise _CorruptRecordError("the gzip member is corrupt") from error
            decompressor, read_size = saved_state, read_size // 2
            continue
        offset += len(chunk) - len(decompressor.unused_data)
        yield decompressed, offset


def _inflate_until_error(source: _RandomAccessReader, offset: int) -> Iterator[bytes]:
    """Yield a gzip member's non-empty decompressed chunks, stopping at any corruption."""
    with suppress(_CorruptRecordError):
        yield from (chunk for chunk, _ in _inflate(source, offset) if chunk)


def _find_next_member(source: _RandomAccessReader, offset: int, limit: int) -> int:
    """Return the offset of the next gzip member starting with a version line, or ``limit``."""
    while (offset := source.find(_MEMBER_START_PATTERN, offset + 1)) < limit:
        if _VERSION_LINE_PATTERN.match(next(_inflate_until_error(source, offset), b"")):
            return offset
    return limit


def _read_member(
    source: _RandomAccessReader, offset: int
) -> tuple[int, Iterable[WarcEntry]]:
    """Return a gzip member's length and entries.

    A member too large to buffer is validated first, then decompressed again for parsing.
    """
    buffer, end, gzip_error = bytearray(), offset, None
    try:
        for chunk, end in _inflate(source, offset):
            if len(buffer) <= _HELD_MEMBER_BYTES:
                buffer += chunk
    except _CorruptRecordError as error:
        gzip_error = str(error)

    def read_chunks(skip_bytes: int) -> Iterator[bytes]:
        is_buffered = len(buffer) <= _HELD_MEMBER_BYTES
        for chunk in [buffer] if is_buffered else _inflate_until_error(source, offset):
            if skip_bytes < len(chunk):
                yield chunk[skip_bytes:]
            skip_bytes = max(0, skip_bytes - len(chunk))

    def with_member_range(entry: WarcEntry) -> WarcEntry:
        problem = (
            entry.problem
            and f"{entry.problem} ({entry.length} bytes from {entry.offset})"
        )
        return WarcEntry(offset, end - offset, problem, *entry[3:])

    entries = _scan_entries(_RandomAccessReader(read_chunks), _VERSION_LINE_PATTERN)
    first_entries = list(islice(entries, 2))
    if sum(not entry.problem for entry in first_entries) < (2 if gzip_error else 1):
        raise _CorruptRecordError(
            gzip_error
            or (
                first_entries[0].problem
                if first_entries
                else "the gzip member is empty"
            )
        )
    entries = map(with_member_range, chain(first_entries, entries))
    if gzip_error:
        # Decompressing a truncated member can overrun into the data appended after it.
        end = _find_next_member(source, offset, end)
        entries = chain(entries, [WarcEntry(offset, end - offset, gzip_error)])
    return end - offset, entries


def _read_record(
    source: _RandomAccessReader, offset: int
) -> tuple[int, Iterable[WarcEntry]]:
    prefix = source.read(offset, _STEP_BYTES)
    if not (version := _VERSION_LINE_PATTERN.match(prefix)):
        raise _CorruptRecordError("there is no version line")
    if _HEADER_TERMINATOR not in prefix:
        prefix = source.read(offset, _MAX_HEADER_BYTES)
    if (header_size := prefix.find(_HEADER_TERMINATOR)) < 0:
        raise _CorruptRecordError("the header does not end")
    headers = _parse_headers(prefix[version.end() : header_size])

    start = offset + header_size + len(_HEADER_TERMINATOR)
    size = int(headers["content-length"])
    if (
        size > MAX_BLOCK_BYTES
        or source.read(start + size, len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
    ):
        raise _CorruptRecordError("the block does not have the stated length")
    block = source.read(start, size)
    _verify_digest(headers, "warc-block-digest", block)

    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_HEADER_TERMINATOR)
        http_head = http_head.decode("latin-1")
        # The digest of a truncated or chunked payload covers different bytes than those stored.
        is_verifiable = (
            "warc-truncated" not in headers
            and "transfer-encoding" not in http_head.lower()
        )
        if headers["warc-type"] == "response" and is_verifiable:
            _verify_digest(headers, "warc-payload-digest", payload)
    length = start + size + len(_HEADER_TERMINATOR) - offset
    return length, [WarcEntry(offset, length, None, headers, http_head, payload)]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (match := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise _CorruptRecordError("a header line is not a field")
        name = match[1].lower()
        value = match[2].rstrip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise _CorruptRecordError(f"{name} is given twice")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if _REQUIRED_HEADERS - headers.keys() or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("a required field is missing or malformed")
    return headers


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against a base32 or hex digest header, if present and supported."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"{name} does not match")

"""Read a single plain or gzipped WARC file, skipping corrupt data.

A record is valid only if it passes every check: gzip checksum, version line, mandatory fields,
trailing CRLFs and any digests. After a failure, the reader resynchronizes at the next gzip member
or version line that starts a valid record and reports the skipped bytes as a gap.
"""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_PARTIAL_FIELDS = {"warc-truncated", "warc-segment-number"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_READ_BYTES = 2**14
# Gzip members up to this size stay buffered after validation. Larger ones are decompressed again.
_MAX_BUFFERED_BYTES = 2**24


class Record(NamedTuple):
    """A valid record. If gzipped, ``offset`` and ``length`` refer to the enclosing gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. ``problem`` names the check that failed at its start."""

    offset: int
    length: int
    problem: str


class _InvalidRecordError(Exception):
    """Raised when no valid record starts at the current offset."""


class _GzipMemberReader:
    """Sliding-window reader over the decompressed content of a valid gzip member.

    The checksum is in the trailer, so the whole member is decompressed before any read is served.
    """

    def __init__(self, source: pa.NativeFile, offset: int, max_record_bytes: int):
        self._source = source
        self.offset = offset
        self.max_record_bytes = max_record_bytes
        self._rewind()
        while not self._inflater.eof:
            self._inflate()
            if self._inflated > _MAX_BUFFERED_BYTES:
                self._window.clear()
        self._size, self.length = self._inflated, self._consumed

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        if offset < self._inflated - len(self._window):
            self._rewind()
        while self._inflated < min(offset + n_bytes, self._size):
            self._inflate()
            self.forget_before(offset - self.max_record_bytes)
        start = offset - (self._inflated - len(self._window))
        return bytes(memoryview(self._window)[start : start + n_bytes])

    def forget_before(self, offset: int) -> None:
        del self._window[: max(offset - (self._inflated - len(self._window)), 0)]

    def _rewind(self) -> None:
        self._inflater, self._window = zlib.decompressobj(wbits=31), bytearray()
        self._consumed = self._inflated = 0

    def _inflate(self) -> None:
        compressed = self._source.read_at(_READ_BYTES, self.offset + self._consumed)
        if not compressed:
            raise _InvalidRecordError("TRUNCATED")
        try:
            content = self._inflater.decompress(compressed)
        except zlib.error as error:
            raise _InvalidRecordError("BAD_GZIP") from error
        self._window += content
        self._inflated += len(content)
        self._consumed += len(compressed) - len(self._inflater.unused_data)


_Source = pa.NativeFile | _GzipMemberReader


def _check_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise _InvalidRecordError("DIGEST_MISMATCH")


def _read_head(source: _Source, offset: int, max_bytes: float) -> bytes:
    size = _READ_BYTES
    buffer = source.read_at(size, offset)
    if not _VERSION_LINE.match(buffer):
        raise _InvalidRecordError("NO_VERSION_LINE")
    while BLANK_LINE not in buffer:
        if len(buffer) < size or b"\0" in buffer:
            raise _InvalidRecordError(
                "TRUNCATED" if len(buffer) < size else "BAD_HEADER"
            )
        if size >= max_bytes:
            raise _InvalidRecordError("OVERSIZED")
        size = min(4 * size, max_bytes)
        buffer = source.read_at(size, offset)
    return buffer[: buffer.index(BLANK_LINE)]


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    # A truncated header runs into the next record's header, producing duplicate fields.
    mandatory = sorted(
        name.lower() for name, _, _ in lines if name.lower() in _MANDATORY_FIELDS
    )
    if mandatory != sorted(_MANDATORY_FIELDS) or not all(
        colon for _, colon, _ in lines
    ):
        raise _InvalidRecordError("BAD_HEADER")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _InvalidRecordError("BAD_HEADER")
    return fields


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Strip any HTTP headers from the block and verify the payload digest.

    Verification is skipped for revisit, partial and transfer-encoded records, whose digest may
    cover different bytes.
    """
    is_http = fields.get("content-type", "").startswith("application/http") or (
        fields["warc-type"] in ("response", "revisit") and block.startswith(b"HTTP/")
    )
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    is_partial = fields["warc-type"] == "revisit" or _PARTIAL_FIELDS & fields.keys()
    if not is_partial and b"\ntransfer-encoding:" not in http_header.lower():
        _check_digest(fields, "warc-payload-digest", payload)
    return payload


def _read_plain(source: _Source, offset: int, max_bytes: float) -> Record | Gap:
    header = _read_head(source, offset, max_bytes)
    fields = _parse_fields(header)
    block_start = offset + len(header) + len(BLANK_LINE)
    block_size = int(fields["content-length"])
    end = block_start + block_size + len(BLANK_LINE)
    if end > source.size():
        raise _InvalidRecordError("TRUNCATED")
    if source.read_at(len(BLANK_LINE), block_start + block_size) != BLANK_LINE:
        raise _InvalidRecordError("BAD_LENGTH")
    if end - offset > max_bytes:
        return Gap(offset, end - offset, "OVERSIZED")
    block = source.read_at(block_size, block_start)
    _check_digest(fields, "warc-block-digest", block)
    return Record(
        offset, end - offset, fields, _extract_verified_payload(fields, block)
    )


def _read_member(member: _GzipMemberReader) -> Iterator[Record | Gap]:
    """Yield the records and gaps in a gzip member, each with the whole member's byte range."""
    if not member.size():
        yield Gap(member.offset, member.length, "NO_VERSION_LINE")
    for entry in _scan(member, member.max_record_bytes, 0, member.size()):
        member.forget_before(entry.offset + entry.length)
        yield entry._replace(offset=member.offset, length=member.length)


def _find_next_record_offset(source: _Source, offset: int, limit: int) -> int:
    overlap = len(b"WARC/1.1\r\n")
    for window_start in range(offset, limit, _READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            source.read_at(_READ_BYTES + overlap, window_start)
        ):
            return window_start + match.start()
    return limit


def _scan(
    source: _Source, max_member_bytes: int, offset: int, limit: int
) -> Iterator[Record | Gap]:
    gap = None
    in_member = isinstance(source, _GzipMemberReader)
    while offset < limit:
        try:
            if (
                not in_member
                and source.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
            ):
                member = _GzipMemberReader(source, offset, max_member_bytes)
                entries, length = _read_member(member), member.length
            else:
                entry = _read_plain(
                    source, offset, max_member_bytes if in_member else math.inf
                )
                entries, length = [entry], entry.length
        except _InvalidRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_offset(source, offset + 1, limit)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=limit - gap.offset)


def scan_archive(
    source: pa.NativeFile,
    max_member_bytes: int = 2**30,
    byte_range: slice = slice(None),
) -> Iterator[Record | Gap]:
    """Iterate over a file's records and gaps in order. Together they cover every byte.

    Gzip members of any size are streamed record by record. To guard against decompression bombs,
    a single record that expands beyond ``max_member_bytes`` is reported as an ``OVERSIZED`` gap.
    Only entries starting within ``byte_range`` are read: records in full, gaps up to its end.
    """
    start, limit, _ = byte_range.indices(source.size())
    return _scan(source, max_member_bytes, start, limit)

"""Serialize WARC records (ISO 28500) and recover intact records from corrupt archives."""

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14
# Gzip members are decompressed one page at a time. Decompression can resume at any of the last _RECENT_PAGES pages.
_PAGE_BYTES, _RECENT_PAGES = 1 << 20, 512


class Record(NamedTuple):
    """An intact record. ``start`` and ``end`` are the file offsets of the record or its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range in which no intact record starts. ``reason`` is the validation failure at its first byte."""

    start: int
    end: int
    reason: str


class InputSplit(NamedTuple):
    """One reader's input: the records starting in ``[start, stop)``. A trailing corrupt range extends to ``end``."""

    start: int
    stop: int
    end: int


class _CorruptDataError(Exception):
    pass


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, optionally as a gzip member. Adds the block digest and length, and omits None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = _VERSION_LINES[-1] + header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return compress_gzip_member(record) if compress else record


def compress_gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, wbits=_GZIP_WINDOW)


def recover_records(
    stream: BinaryIO,
    max_record_bytes: int,
    split: InputSplit | None = None,
    members: bool = True,
) -> Iterator[Record | CorruptRange]:
    """Yield the intact records and corrupt ranges of a seekable archive or split. Together they cover every byte.

    A corrupt record's length cannot be trusted, so after a validation failure the scan resumes at the next byte
    and continues to the next gzip member or version line that passes all checks.
    """
    size = stream.seek(0, io.SEEK_END)
    corrupt_range = None
    start, stop, end = split or InputSplit(0, size, size)
    for position, _, items, error in _iter_read_attempts(
        stream, max_record_bytes, start, stop, members
    ):
        if error:
            corrupt_range = corrupt_range or CorruptRange(position, end, error)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        yield from items
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range


def find_readable_span(
    stream: BinaryIO, max_record_bytes: int, start: int, stop: int
) -> range:
    """Return the byte range spanning all readable records and gzip members that start in ``[start, stop)``."""
    span = range(0)
    for position, end, _, error in _iter_read_attempts(
        stream, max_record_bytes, start, stop, members=True
    ):
        if not error:
            span = range(span.start if span else position, end)
    return span


def plan_splits(
    size: int, split_bytes: int, spans: Mapping[int, range]
) -> tuple[list[InputSplit], list[range]]:
    """Return the input splits of an archive and the byte ranges that still need to be scanned.

    Reading the splits independently gives the same result as reading the whole archive sequentially. The splits
    are final only once no ranges are left to scan.

    ``spans`` holds the :func:`find_readable_span` results so far, keyed by scan start offset. A scan that started
    inside a record may have mistaken part of its payload for another record. Its span then overlaps the previous
    one, and the scan must be repeated from the end of that previous span.
    """
    bounds, pending_ranges, covered_end = [], [], 0
    for boundary in range(0, size, split_bytes):
        stop, span = min(size, boundary + split_bytes), spans.get(boundary)
        if covered_end >= stop:
            continue
        if span and span.start < covered_end:
            span = spans.get(covered_end)
        if span is None and size > split_bytes:
            pending_ranges.append(range(max(boundary, covered_end), stop))
            # A rescan nearly always ends where the first scan did, so keep checking later boundaries in the meantime.
            span = spans.get(boundary)
        if covered_end >= boundary or span:
            bounds.append(
                (covered_end if covered_end >= boundary else span.start, stop)
            )
        covered_end = max(covered_end, span.stop) if span else covered_end
    ends = [*(start for start, _ in bounds[1:]), size]
    return [
        InputSplit(start, stop, end) for (start, stop), end in zip(bounds, ends)
    ], pending_ranges


def _iter_read_attempts(
    stream: BinaryIO, max_bytes: int, position: int, stop: int, members: bool
) -> Iterator[tuple[int, int, Iterable[Record | CorruptRange], str | None]]:
    """Yield ``(offset, next offset, items, error)`` for each read attempted before ``stop``."""
    while position < stop:
        stream.seek(position)
        is_member = members and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        stream.seek(position)
        try:
            items, error = (
                _read_member(stream, max_bytes)
                if is_member
                else [_read_record(stream, max_bytes)]
            ), None
        except _CorruptDataError as exc:
            items, error = [], str(exc)
        end = (
            _find_next_candidate_offset(stream, position + 1, stop)
            if error
            else stream.tell()
        )
        yield position, end, items, error
        position = end


def _find_next_candidate_offset(stream: BinaryIO, position: int, stop: int) -> int:
    for start in range(position, stop, _READ_BYTES):
        stream.seek(start)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return stop


def _inflate_page(stream: BinaryIO, decompressor, stop: int = sys.maxsize) -> bytes:
    """Decompress a member's next page, reading up to ``stop``. Leaves the stream at the first unconsumed byte."""
    page = bytearray()
    while len(page) < _PAGE_BYTES and not decompressor.eof:
        compressed = stream.read(min(_READ_BYTES, stop - stream.tell()))
        if not compressed and stream.tell() < stop:
            raise _CorruptDataError("gzip member cut off")
        try:
            page += decompressor.decompress(compressed, _PAGE_BYTES - len(page))
        except zlib.error:
            raise _CorruptDataError("gzip member corrupt") from None
        if not compressed:
            break
    stream.seek(
        stream.tell()
        - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    )
    return bytes(page)


class _GzipMemberReader(io.RawIOBase):
    """Seekable reader over the first ``size`` decompressed bytes of a gzip member. Keeps one page in memory."""

    def __init__(self, stream: BinaryIO, start: int, stop: int, size: int):
        self._stream = stream
        self._stop = stop
        self._size = size
        self._position = 0
        self._number = None
        self._page = b""
        self._states = {0: (start, zlib.decompressobj(_GZIP_WINDOW))}

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        target_page, page_offset = divmod(self._position, _PAGE_BYTES)
        while self._number != target_page:
            self._number = max(
                page_number
                for page_number in self._states
                if page_number <= target_page
            )
            offset, decompressor = self._states[self._number]
            self._stream.seek(offset)
            self._page = _inflate_page(
                self._stream, decompressor := decompressor.copy(), self._stop
            )
            self._states[self._number + 1] = self._stream.tell(), decompressor
            if self._number > _RECENT_PAGES:
                self._states.pop(self._number - _RECENT_PAGES, None)
        data = self._page[page_offset : page_offset + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _measure_readable_prefix(
    stream: BinaryIO, start: int, max_size: int = sys.maxsize
) -> tuple[int, int]:
    """Return the end offset and decompressed size of a corrupt member's readable prefix, up to ``max_size`` bytes."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    position = start
    size = 0
    read_size = _READ_BYTES
    while read_size and size < max_size:
        stream.seek(position)
        compressed = stream.read(read_size)
        trial = decompressor.copy()
        try:
            n_bytes = len(
                trial.decompress(compressed, min(_PAGE_BYTES, max_size - size))
            )
        except zlib.error:
            read_size //= 2
            continue
        if not compressed and not n_bytes:
            break
        decompressor = trial
        position = position + len(compressed) - len(trial.unconsumed_tail)
        size = size + n_bytes
    return position, size


def _recover_member(
    stream: BinaryIO, start: int, max_bytes: int, error: _CorruptDataError
) -> Iterable[Record | CorruptRange]:
    """Recover a corrupt member's digest-verified records, followed by a corrupt range up to the next candidate offset.

    Digests do not cover headers, so a corrupt member's only record is discarded: it must contain the corruption.
    """
    readable_prefix = _measure_readable_prefix(stream, start)

    def iter_items() -> Iterator[Record | CorruptRange]:
        for item in recover_records(
            io.BufferedReader(_GzipMemberReader(stream, start, *readable_prefix)),
            max_bytes,
            members=False,
        ):
            is_unverified = isinstance(item, Record) and not _has_digest(item.fields)
            yield (
                CorruptRange(item.start, item.end, "no digest in a damaged member")
                if is_unverified
                else item
            )

    last_end = max(
        (item.end for item in iter_items() if isinstance(item, Record)), default=0
    )
    if (
        not last_end
        or str(error) == "gzip member corrupt"
        and next(iter_items()).end == readable_prefix[1]
    ):
        raise error
    end, _ = _measure_readable_prefix(stream, start, last_end - len(_BLANK_LINE))
    corrupt_tail = CorruptRange(
        end,
        stream.seek(
            _find_next_candidate_offset(stream, end, stream.seek(0, io.SEEK_END))
        ),
        str(error),
    )
    return chain(
        (
            item._replace(start=start, end=end)
            for item in iter_items()
            if item.end <= last_end
        ),
        [corrupt_tail],
    )


def _read_member(stream: BinaryIO, max_bytes: int) -> Iterable[Record | CorruptRange]:
    """Validate a member and leave the stream at its end. Large members are decompressed again as records are read."""
    start = stream.tell()
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    try:
        size = len(page := _inflate_page(stream, decompressor))
        while not decompressor.eof:
            size += len(_inflate_page(stream, decompressor))
    except _CorruptDataError as exc:
        return _recover_member(stream, start, max_bytes, exc)
    end = stream.tell()
    if not size:
        return [CorruptRange(start, end, "gzip member empty")]
    content = (
        io.BytesIO(page)
        if size == len(page)
        else io.BufferedReader(_GzipMemberReader(stream, start, end, size))
    )
    oversized = CorruptRange(0, size, "record too large")
    return (
        (
            CorruptRange(start, end, "gzip member too large")
            if item == oversized
            else item._replace(start=start, end=end)
        )
        for item in recover_records(content, max_bytes, members=False)
    )


def _read_fields(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    fields = {}
    name = None
    limit = stream.tell() + max_bytes
    while (line := stream.readline(max(0, limit - stream.tell()))) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise _CorruptDataError("header malformed")
        name = match[1].decode().lower()
        if name in fields and name in _MANDATORY_FIELDS:
            # A duplicate mandatory field means a truncated header has run into the next one.
            raise _CorruptDataError("header malformed")
        fields[name] = match[2].strip().decode(errors="replace")
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptDataError("header incomplete")
    return fields


def _read_record(stream: BinaryIO, max_bytes: int) -> Record:
    start = stream.tell()
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptDataError("no version line")
    fields = _read_fields(stream, max_bytes)
    if (length := int(fields["content-length"])) > max_bytes:
        raise _CorruptDataError("record too large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("length wrong or record cut off")
    _verify_digest(fields.get("warc-block-digest", ""), block, "block digest wrong")
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] != "revisit" and "warc-block-digest" not in fields:
        _verify_digest(
            fields.get("warc-payload-digest", ""), payload, "payload digest wrong"
        )
    return Record(start, stream.tell(), fields, http_head, payload)


def _has_digest(fields: Mapping[str, str]) -> bool:
    """Return whether the record has a digest that is verified on read."""
    payload_digest = (
        fields.get("warc-payload-digest", "")
        if fields["warc-type"] != "revisit"
        else ""
    )
    return (
        fields.get("warc-block-digest", payload_digest).lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _verify_digest(digest_field: str, data: bytes, error_message: str) -> None:
    """Verify ``data`` against a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptDataError(error_message)

"""Write pages to WARC (Web ARChive) files, and read WARC files with recovery from corruption.

Tasks stream files through Arrow's file systems, so a folder may be local or on HDFS, S3 or GCS, but it must be
accessible from every executor. Each task processes one record at a time, and large files are split across tasks.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    expr,
    first,
    format_string,
    input_file_name,
    length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenantferry.llm.tables import settled, text_or_empty
from tenantferry.llm.warc_format import (
    CorruptRange,
    InputSplit,
    Record,
    plan_splits,
    compress_gzip_member,
    find_readable_span,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.files import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_SPAN_SCHEMA = "file string, start long, first long, last long"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _add_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the largest page id with the same payload, to pages that will be written as revisits."""
    content_hash = unhex(sha2("payload", 256))
    grouped = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        content_hash.alias("content")
    )
    originals = (
        grouped.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = lookup_join(pages, originals, "left", content=content_hash)
    return joined.withColumn(
        "original", expr("if(original <=> page_id, null, original)")
    )


def _response_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit written by any task can reference its response."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = format_sha1_digest(payload)
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _response_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _response_id(original_id, digest, date)
        fields["WARC-Refers-To-Page-ID"] = original_id
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_head.encode() + (b"" if is_revisit else payload), compress=False
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (page_id, url, html) to ``folder``, which must not already exist.

    Returns one row per ``file``, with ``n_records`` and the ``max_record_bytes`` needed to read all of its records.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and the rest as revisits. Rows tied for that id
    are all responses, and null ids sort lowest. A null url is written as ``about:blank``. Other columns are ignored.

    Each non-empty partition writes one temporary file and renames it on completion, so a retried task overwrites its
    own output and partial files from failed tasks stay hidden from readers.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    uri = quote(target.make().uri(), safe="/:@")
    timestamp = (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        temp_path = f"{path}/_{name}-{uuid4().hex}"
        max_bytes = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for n_records, page in enumerate(chain([first_row], rows), start=1):
                record = _serialize_page(page, timestamp)
                max_bytes = max(max_bytes, len(record))
                stream.write(compress_gzip_member(record) if compress else record)
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {
                "file": [f"{uri}/{name}"],
                "n_records": [n_records],
                "max_record_bytes": [max_bytes],
            }
        )

    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    output_schema = "file string, n_records long, max_record_bytes long"
    return settled(
        spark,
        lambda: _add_original_ids(rows, min_revisit_bytes).mapInArrow(
            write_partition, output_schema
        ),
    )


def _parse_page_id(raw_id: str | None) -> int | None:
    return (
        int(raw_id)
        if re.fullmatch("-?[0-9]{1,19}", raw_id or "")
        and -(2**63) <= int(raw_id) < 2**63
        else None
    )


def _build_entry(file: str, item: Record | CorruptRange) -> dict:
    location = {"file": file, "start": item.start, "end": item.end}
    if isinstance(item, CorruptRange):
        return location | {"damage": item.reason}
    fields = item.fields
    payload = item.payload
    payload_bytes = len(item.payload)
    digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length: *([0-9]{1,18})\b", item.http_head
        )
        payload = None
        payload_bytes = length_match and int(length_match[1])
    elif not digest:
        digest = format_sha1_digest(payload)
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("warc-page-id")),
        "refers_to_page_id": _parse_page_id(fields.get("warc-refers-to-page-id")),
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": digest and digest.rpartition(":")[2],
    }


def _open_file(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), 1 << 20)


def _create_task_partitions(
    spark: SparkSession, rows: list[tuple], *offset_cols: str
) -> DataFrame:
    """Create a DataFrame of ``file`` and the given offset columns, with one row per partition."""
    schema = pa.schema(
        {"task": pa.int32(), "file": pa.string()}
        | dict.fromkeys(offset_cols, pa.int64())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (task, *row))) for task, row in enumerate(rows)], schema
    )
    return (
        spark.createDataFrame(table)
        .repartitionById(max(1, len(rows)), "task")
        .drop("task")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _pieces(
    spark: SparkSession, path: str, max_record_bytes: int, split_bytes: int
) -> DataFrame:
    """Return one row per input split of each ``file`` at ``path``. The driver collects only two offsets per split."""

    def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, stop in _iter_rows(batches):
            with _open_file(file) as stream:
                span = find_readable_span(stream, max_record_bytes, start, stop)
            yield pa.record_batch(
                {
                    "file": [file],
                    "start": [start],
                    "first": [span.start],
                    "last": [span.stop],
                }
            )

    file_sizes = dict(
        spark.read.format("binaryFile")
        .load(path)
        .select(input_file_name(), "length")
        .collect()
    )
    spans = {file: {} for file in file_sizes}
    while True:
        split_plans = {
            file: plan_splits(size, split_bytes, spans[file])
            for file, size in sorted(file_sizes.items())
        }
        pending_ranges = [
            (file, part.start, part.stop)
            for file, (_, parts) in split_plans.items()
            for part in parts
        ]
        if not pending_ranges:
            break
        spans_df = _create_task_partitions(
            spark, pending_ranges, "start", "stop"
        ).mapInArrow(find_spans, _SPAN_SCHEMA)
        for file, start, span_start, span_stop in spans_df.collect():
            spans[file][start] = range(span_start, span_stop)
    return _create_task_partitions(
        spark,
        [
            (file, *split)
            for file, (splits, _) in split_plans.items()
            for split in splits
        ],
        *InputSplit._fields,
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    split_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the archives at ``path``, returning one row per valid record and per quarantined byte range.

    Every row has ``file``, ``start`` and ``end``. A quarantined range adds only ``damage``, the failed check; see
    :func:`get_quarantined_ranges`. A record has its type, id, date, url, page ids and payload. A revisit has a null
    ``payload``, but carries the original's ``payload_bytes`` and ``payload_digest``; see :func:`resolve_revisits`.

    Files may be uncompressed or gzipped, with any number of records per gzip member. Gzip checksums, headers, lengths
    and digests are validated. Records larger than ``max_record_bytes`` are also quarantined, so a decompression bomb
    cannot exhaust memory. Records in a corrupt member are kept if their own digests are valid. An empty file or folder
    produces no rows.

    Each task reads about ``split_bytes``, which does not affect the result. Larger files require an extra parallel
    pass up front to find split boundaries.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, *offsets in _iter_rows(batches):
            entries, buffered_bytes = [], 0
            with _open_file(file) as stream:
                for item in recover_records(
                    stream, max_record_bytes, InputSplit(*offsets)
                ):
                    entries.append(_build_entry(file, item))
                    buffered_bytes += 512 + len(entries[-1].get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    return _pieces(spark, path, max_record_bytes, split_bytes).mapInArrow(
        read_splits, from_arrow_schema(_ENTRY_SCHEMA)
    )


def get_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`read_warc`."""
    return entries.where("damage IS NULL").drop("damage")


def get_records_or_fail(entries: DataFrame) -> DataFrame:
    """Like :func:`get_valid_records`, but fail the Spark job if it encounters a quarantined range."""
    error_message = format_string(
        "bytes %d to %d of %s are unreadable: %s", "start", "end", "file", "damage"
    )
    return entries.where(
        assert_true(col("damage").isNull(), error_message).isNull()
    ).drop("damage")


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges :func:`read_warc` skipped: ``file``, ``start``, ``end`` (exclusive) and ``damage``."""
    return entries.where("damage IS NOT NULL").select("file", "start", "end", "damage")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest, leaving it null if there is none."""
    revisit_digests = (
        records.where("record_type = 'revisit'").select("payload_digest").distinct()
    )
    responses = lookup_join(
        records.where("record_type = 'response'"),
        revisit_digests,
        payload_digest="payload_digest",
    )
    payloads = responses.groupBy("payload_digest").agg(
        first("payload").alias("payload")
    )
    revisits = records.where("record_type = 'revisit'").drop("payload")
    resolved = lookup_join(revisits, payloads, "left", payload_digest="payload_digest")
    return records.where("record_type <> 'revisit'").unionByName(resolved)

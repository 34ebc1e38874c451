"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantferry.llm.queries import archive_round_trip
from tenantferry.llm.warc import (
    get_valid_records,
    get_quarantined_ranges,
    read_warc,
    resolve_revisits,
    get_records_or_fail,
    write_warc,
)
from tenantferry.llm.warc_format import (
    CorruptRange,
    InputSplit,
    Record,
    plan_splits,
    find_readable_span,
    serialize_record,
    recover_records,
)
from tests.llm.corpora import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FALSE_RECORD_MARKERS = b"WARC/1.1\r\n\x1f\x8b\x08"
PAYLOADS = [generate_text(random.Random(seed), 40).encode() for seed in range(6)]


def record(record_id: int, compress: bool, payload: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize_record(
        fields, PAYLOADS[record_id] if payload is None else payload, compress
    )


def salvage_records(archive: bytes, max_record_bytes: int = 10**6) -> list:
    return list(recover_records(io.BytesIO(archive), max_record_bytes))


@settings(deadline=None, max_examples=500)
@given(
    st.booleans(),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=20) | st.just(FALSE_RECORD_MARKERS),
)
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    compress, offset_fraction, n_lost, inserted
):
    records = [record(record_id, compress) for record_id in range(6)]
    original = b"".join(records)
    offset = int(offset_fraction * len(original))
    archive = original[:offset] + inserted + original[offset + n_lost :]
    entries = salvage_records(archive)
    byte_ranges = pairwise(accumulate(map(len, records), initial=0))
    intact_payloads = {
        payload
        for payload, (start, end) in zip(PAYLOADS, byte_ranges)
        if end <= offset or start >= offset + n_lost
    }
    assert (
        intact_payloads
        <= {item.payload for item in entries if isinstance(item, Record)}
        <= set(PAYLOADS)
    )
    assert [0, *(item.end for item in entries)] == [
        *(item.start for item in entries),
        len(archive),
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (bytes(40_000), "no version line"),
        (record(1, False).replace(b"WARC-Date", b"WARC-Data"), "header incomplete"),
        (record(1, False).replace(b"WARC-Date:", b"WARC-Date"), "header malformed"),
        (
            record(1, False).replace(b"Content-Length: ", b"Content-Length: 9"),
            "length wrong or record cut off",
        ),
        (
            record(1, False).replace(PAYLOADS[1], PAYLOADS[1].swapcase()),
            "block digest wrong",
        ),
        (
            gzip.compress(
                record(1, False).replace(PAYLOADS[1], PAYLOADS[1].swapcase())
            ),
            "block digest wrong",
        ),
        (record(1, True)[:-8] + bytes(8), "gzip member corrupt"),
        (record(1, True, bytes(10**7)), "gzip member too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    first = record(0, True)
    before, corrupt_range, after = salvage_records(first + damaged + record(2, False))
    assert (before.payload, after.payload) == (PAYLOADS[0], PAYLOADS[2])
    assert corrupt_range == CorruptRange(len(first), len(first) + len(damaged), reason)


def test_nested_records_are_parsed_from_gzip_members_but_not_payloads():
    inner = record(0, False) + record(1, False)
    assert [item.payload for item in salvage_records(record(2, False, inner))] == [
        inner
    ]
    assert [item.payload for item in salvage_records(gzip.compress(inner))] == PAYLOADS[
        :2
    ]


def test_size_limit_applies_per_record_in_gzip_member():
    payloads = [random.Random(seed).randbytes(5000) * 60 for seed in range(12)]
    records = [
        record(record_id, False, payload) for record_id, payload in enumerate(payloads)
    ]
    records[3], records[8] = records[3][:-1000], record(8, False, bytes(3 * 10**6))
    member = gzip.compress(b"".join(records))
    entries = salvage_records(member + record(0, True))
    payloads[3], payloads[8] = "length wrong or record cut off", "record too large"
    assert [
        item.reason if isinstance(item, CorruptRange) else item.payload
        for item in entries
    ] == [*payloads, PAYLOADS[0]]
    assert {item[:2] for item in entries[:-1]} == {(0, len(member))}
    assert find_readable_span(io.BytesIO(member), 10**6, 0, 10) == range(len(member))


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [b"", record(0, True)], ids=["last", "followed"])
@pytest.mark.parametrize("n_lost", [4, 20_000])
def test_truncated_member_yields_intact_records_once_and_a_corrupt_range(
    level, following, n_lost
):
    payloads = [
        generate_text(random.Random(seed), 400).encode() for seed in range(1000)
    ]
    records = [
        record(record_id, False, payload) for record_id, payload in enumerate(payloads)
    ]
    member = gzip.compress(b"".join(records), level)[:-n_lost]
    decompressed_size = len(zlib.decompressobj(31).decompress(member))
    intact_payloads = [
        payload
        for payload, end in zip(payloads, accumulate(map(len, records)))
        if end <= decompressed_size
    ]
    entries = salvage_records(member + following)
    assert [item.payload for item in entries if isinstance(item, Record)] == [
        *intact_payloads,
        *PAYLOADS[: bool(following)],
    ]
    corrupt_ranges = [item for item in entries if isinstance(item, CorruptRange)]
    assert [entries[0].end, *(span.end for span in corrupt_ranges)] == [
        *(span.start for span in corrupt_ranges),
        len(member),
    ]
    assert len(intact_payloads) > 900 and corrupt_ranges[0].reason.startswith(
        "gzip member"
    )


def test_records_without_digest_are_rejected_in_corrupt_member():
    record_without_digest = record(1, False).replace(
        b"WARC-Block-Digest", b"Other-Field"
    )
    entries = salvage_records(
        gzip.compress(record(0, False) + record_without_digest + record(2, False))[:-8]
        + bytes(8)
    )
    reasons = ["no digest in a damaged member", "gzip member corrupt"]
    assert [item[-1] for item in entries] == [
        PAYLOADS[0],
        reasons[0],
        PAYLOADS[2],
        reasons[1],
    ]


# Valid records, records with other records nested in their payload, and several kinds of corruption.
PARTS = [
    record(0, False),
    record(1, True),
    record(2, False, record(3, False) + record(4, True) + record(5, False)),
]
PARTS += [
    gzip.compress(record(3, False, record(4, True) * 3), compresslevel=0),
    gzip.compress(b"no record" * 30),
]
PARTS += [
    record(4, False)[:-70],
    record(5, True)[:-30],
    bytes(900),
    FALSE_RECORD_MARKERS,
    PARTS[2][:-10],
]
PARTS += [
    gzip.compress(record(0, False) + record(1, False) + record(2, False), level)[:-40]
    for level in (0, 6)
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PARTS), max_size=12), st.integers(20, 3000))
def test_split_reads_match_sequential_read(parts, split_bytes):
    archive, spans = b"".join(parts), {}
    stream = io.BytesIO(archive)
    while unscanned_ranges := plan_splits(len(archive), split_bytes, spans)[1]:
        spans |= {
            part.start: find_readable_span(stream, 10**6, part.start, part.stop)
            for part in unscanned_ranges
        }
    splits, _ = plan_splits(len(archive), split_bytes, spans)
    assert [
        item for split in splits for item in recover_records(stream, 10**6, split)
    ] == salvage_records(archive)
    assert all(split.stop - split.start <= split_bytes for split in splits)


def test_small_file_needs_no_boundary_scan():
    assert plan_splits(100, 100, {}) == ([InputSplit(0, 100, 100)], [])


def test_large_file_is_split_across_tasks(spark, tmp_path):
    archive = b"".join(PARTS * 2)
    (tmp_path / "large.warc").write_bytes(archive)
    (tmp_path / "empty.warc").touch()
    entries = read_warc(spark, str(tmp_path), split_bytes=1000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = sorted(entries.collect(), key=lambda row: row.start)
    actual = [(row.start, row.end, row.damage or row.payload) for row in rows]
    assert actual == [
        (item.start, item.end, item[-1]) for item in salvage_records(archive)
    ]
    assert len({row.task for row in rows}) > 6


def test_round_trip_of_edge_case_pages(spark, tmp_path):
    rows = [
        (1, "a", "é same"),
        (7, "b\r\nInjected: 1", "é same"),
        (7, None, "é same"),
        (None, "c", "é same"),
    ]
    rows += [
        (2, "", None),
        (3, "d", ""),
        (None, "e", "\r\n\r\nWARC/1.1\r\n"),
        (-4, "f", "x" * 3_000_000),
    ]
    add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    original_ids = [7, None, None, 7, 3, None, None, None]
    assert Counter(archive_round_trip(spark, str(tmp_path)).collect()) == Counter(
        build_expected_row(page_id, html, original_id)
        for (page_id, _, html), original_id in zip(rows, original_ids)
    )


@pytest.mark.parametrize("compress", [True, False])
def test_corrupt_file_is_recovered_and_corrupt_range_quarantined(
    spark, tmp_path, compress
):
    rows = [
        (page_id, f"http://site.example/{page_id}", PAYLOADS[page_id % 5].decode())
        for page_id in range(9, -1, -1)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1)
    output_dir = tmp_path / "an archive 100%"
    assert (
        sum(
            row.n_records
            for row in write_warc(pages, str(output_dir), compress=compress).collect()
        )
        == 10
    )
    target_record = read_warc(spark, str(output_dir)).filter("page_id = 7").first()
    file = output_dir / target_record.file.rpartition("/")[2]
    content = file.read_bytes()
    file.write_bytes(
        content[: target_record.end - 40] + content[target_record.end - 30 :]
    )

    entries = read_warc(spark, str(output_dir))
    assert [
        (span.start, span.end) for span in get_quarantined_ranges(entries).collect()
    ] == [(target_record.start, target_record.end - 10)]
    payloads = {
        row.page_id: row.payload
        for row in resolve_revisits(get_valid_records(entries)).collect()
    }
    assert payloads == {
        page_id: None if page_id == 2 else PAYLOADS[page_id % 5]
        for page_id in range(10)
        if page_id != 7
    }
    with pytest.raises(FileExistsError):
        write_warc(pages, str(output_dir))
    with pytest.raises(
        Exception, match=f"bytes {target_record.start} to .* are unreadable"
    ):
        get_records_or_fail(entries).select("page_id").collect()


def test_revisit_deduplication_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    bodies = [None, "", *(generate_text(rng, 3) for _ in range(80))]
    rows = [
        (page_id, "u" * 900, rng.choice(["hot", rng.choice(bodies)]))
        for page_id in rng.sample(range(999), 300)
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    original_ids = {html or "": page_id for page_id, _, html in sorted(rows)}
    expected = {(page_id, original_ids[html or ""]) for page_id, _, html in rows}
    actual = archive_round_trip(spark, str(tmp_path)).collect()
    assert {
        (row.page_id, row.page_id if row.record_type == "response" else row.refers_to)
        for row in actual
    } == expected
    assert len(actual) == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGE_SCHEMA,
    )
    write_warc(pages, str(tmp_path / "out"), min_revisit_bytes=4)
    revisits = read_warc(spark, str(tmp_path / "out")).filter("record_type = 'revisit'")
    assert revisits.select("page_id").collect() == [(3,)]


def test_round_trip_of_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_round_trip(spark, str(tmp_path)).collect() == []

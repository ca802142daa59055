"""Tests for writing WARC archives and recovering corrupt ones. All test data is synthetic."""

import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest

from bonusbook.llm.formats import warc
from bonusbook.llm.formats.warc_salvage import Gap, Record, scan_archive
from tests.llm.corpora import generate_text

PAYLOADS = [generate_text(seed, 40 * seed).encode() for seed in range(8)]
RECORDS = [
    warc.format_record(
        {"page_id": i, "url": f"http://example.com/{i}"}, p, None, "2025-01-01"
    )
    for i, p in enumerate(PAYLOADS)
]
GZIP_MEMBERS = list(map(warc.gzip_member, RECORDS))
CORRUPTIONS = {
    "flipped bit": lambda part: part[:-30] + bytes([part[-30] ^ 1]) + part[-29:],
    "lost start": lambda part: part[5:],
    "cut in the header": lambda part: part[:70],
    "cut in the block": lambda part: part[:-40],
    "zeroed": lambda part: bytes(len(part)),
    "false starts": lambda _: b"\x1f\x8b\x08junkWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    * 900,
}


def _scan(content, **options):
    entries = list(scan_archive(pa.BufferReader(content), **options))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("place", [0, 3, 7])
@pytest.mark.parametrize("parts", [RECORDS, GZIP_MEMBERS], ids=["plain", "gzip"])
def test_scan_skips_only_corrupt_record_and_reports_its_byte_range(
    parts, place, damage
):
    prefix = b"".join(parts[:place])
    corrupted = CORRUPTIONS[damage](parts[place])
    payloads, gaps = _scan(prefix + corrupted + b"".join(parts[place + 1 :]))
    assert payloads == PAYLOADS[:place] + PAYLOADS[place + 1 :]
    assert [gap[:2] for gap in gaps] == [(len(prefix), len(corrupted))]


@pytest.mark.parametrize("seed", range(40))
def test_random_corruption_yields_only_valid_payloads_and_accounts_for_all_bytes(seed):
    rng = random.Random(seed)
    content = bytearray(
        b"".join(rng.choice(pair) for pair in zip(RECORDS, GZIP_MEMBERS))
    )
    for _ in range(2):
        start = rng.randrange(len(content))
        content[start : start + rng.randint(0, 60)] = rng.randbytes(rng.randint(0, 60))
    entries = list(scan_archive(pa.BufferReader(content)))
    assert [e.offset for e in entries[1:]] + [len(content)] == [
        sum(e[:2]) for e in entries
    ]
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    assert set(payloads) <= set(PAYLOADS)
    assert len(payloads) >= len(PAYLOADS) - 4


def test_record_embedded_in_valid_payload_is_not_parsed_separately():
    outer = warc.format_record(
        {"page_id": 1, "url": None}, RECORDS[2], None, "2025-01-01"
    )
    assert _scan(outer + GZIP_MEMBERS[1]) == ([RECORDS[2], PAYLOADS[1]], [])


def test_single_member_gzip_skips_only_oversized_records():
    content = gzip.compress(b"".join(RECORDS))
    assert _scan(content) == (PAYLOADS, [])
    assert _scan(content, max_member_bytes=len(RECORDS[7])) == (PAYLOADS, [])
    oversized = [(0, len(content), "OVERSIZED")] * 5
    assert _scan(content, max_member_bytes=999) == (PAYLOADS[:3], oversized)


def test_large_member_scan_skips_gzip_bombs_and_corruption_with_bounded_memory():
    def make_record(payload):
        return warc.format_record(
            {"page_id": 1, "url": None}, payload, None, "2025-01-01"
        )

    page = bytes(2**18)
    long_block = make_record(RECORDS[1] + bytes(2**26))
    long_header = b"WARC/1.1\r\n" + b"a" * 2**26
    parts = [
        *[make_record(page)] * 300,
        long_block,
        long_block[:450],
        RECORDS[2],
        long_header,
        RECORDS[3],
    ]
    source = pa.BufferReader(gzip.compress(b"".join(parts), 1) + GZIP_MEMBERS[4])
    tracemalloc.start()
    try:
        entries = scan_archive(source, max_member_bytes=2**20)
        actual = [e.problem if isinstance(e, Gap) else len(e.payload) for e in entries]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    size_2, size_3, size_4 = map(len, PAYLOADS[2:5])
    assert actual[:300] == [len(page)] * 300
    assert actual[300:] == [
        "OVERSIZED",
        "BAD_LENGTH",
        size_2,
        "OVERSIZED",
        size_3,
        size_4,
    ]
    assert peak_bytes < 2**25


@pytest.mark.parametrize(("min_bytes", "empty_refers_to"), [(0, 4), (1, None)])
def test_round_trip_stores_duplicates_as_revisits(
    spark, tmp_path, min_bytes, empty_refers_to
):
    long_page = generate_text(1, 400_000) + "é"
    pages = [
        (7, "http://example.com/a b\r\nWARC-Type: x", "same", 3),
        (3, None, "same", None),
        (3, None, "same", None),
        (None, "http://example.com/é", "same", 3),
        (None, "", "alone", None),
        (4, "", None, None),
        (5, "", "", empty_refers_to),
        (6, "", long_page, None),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string, digest long"
    )
    warc.write_archives(pages_df, str(tmp_path / "odd name"), min_bytes)
    rows = warc.resolve_revisits(
        warc.scan_archives(spark, str(tmp_path / "odd name"))
    ).collect()
    actual = [
        (row.page_id, row.payload.decode(), row.refers_to, row.record_type)
        for row in rows
    ]
    expected = [
        (i, html or "", ref, "revisit" if ref else "response")
        for i, _, html, ref in pages
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_salvage_writes_records_and_quarantines_gaps(spark, tmp_path):
    page = {"page_id": 9, "url": None}
    original = {"page_id": 1, "url": "http://example.com/1"}
    revisit = warc.format_record(page, PAYLOADS[1], original, "2025-01-01")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50] + GZIP_MEMBERS[2]
    )
    (tmp_path / "in" / "b.warc").write_bytes(revisit + b"junk")
    records_df, _ = warc.salvage_records(
        warc.scan_archives(spark, str(tmp_path / "in")), str(tmp_path)
    )

    pages_df = warc.resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert sorted(pages_df.collect()) == [
        (0, 0, None),
        (2, len(PAYLOADS[2]), None),
        (9, None, None),
    ]
    gaps = sorted(spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert [gap[1:3] for gap in gaps] == [(len(GZIP_MEMBERS[0]), 50), (len(revisit), 4)]
    assert gaps[1].problem == "NO_VERSION_LINE"


@pytest.mark.parametrize("split_bytes", [len(RECORDS[7]), 5000])
def test_split_scan_matches_sequential_scan(spark, tmp_path, split_bytes):
    embedded = b"".join([*RECORDS[:3], *GZIP_MEMBERS[:3]])
    outer = warc.format_record(
        {"page_id": 8, "url": None}, embedded, None, "2025-01-01"
    )
    parts = [
        RECORDS[7],
        *GZIP_MEMBERS[:4],
        outer,
        GZIP_MEMBERS[5][:-9],
        bytes(4000),
        *RECORDS[3:6],
    ]
    (tmp_path / "large.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc").write_bytes(b"")
    entries_df = warc.scan_archives(spark, str(tmp_path), split_bytes=split_bytes)
    rows = entries_df.selectExpr("*", "spark_partition_id() AS task").collect()
    rows.sort(key=lambda row: row.offset)

    def get_byte_offsets(gaps):
        return [
            offset
            for gap in gaps
            for offset in range(gap.offset, gap.offset + gap.length)
        ]

    payloads, gaps = _scan(b"".join(parts))
    assert [row.payload for row in rows if not row.problem] == payloads
    assert get_byte_offsets(row for row in rows if row.problem) == get_byte_offsets(
        gaps
    )
    assert len({row.task for row in rows}) > 1


def test_scan_uses_one_partition_per_archive(spark, tmp_path):
    for i in range(16):
        (tmp_path / f"{i}.warc.gz").write_bytes(GZIP_MEMBERS[1])
    partitions_df = warc.scan_archives(spark, str(tmp_path)).selectExpr(
        "spark_partition_id()"
    )
    assert sorted(partition_id for (partition_id,) in partitions_df.collect()) == list(
        range(16)
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages_df, str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(warc.scan_archives(spark, str(tmp_path))).isEmpty()

"""Record-level round-trip tests for WARC archives. All pages are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from moodmix.llm.jobs import archive_pages
from moodmix.llm.seekable import BundleReader, BundleWriter
from moodmix.llm.warc import read_warc, write_warc
from moodmix.llm.warc_records import build_page_record, parse_page_record
from tests.llm.support import generate_text, read_rows, table
from tests.support import collect_sorted_tuples

UTC = timezone.utc
PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/ä b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n😀"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/4", "same"),
    (4, "http://a.example/4", "same"),
    (9, "http://a.example/9", "same"),
    (9, "http://a.example/9", "same"),
    (-5, "http://a.example/long", generate_text(200_000, 1)),
    (None, "http://a.example/none", "same"),
]


def compute_expected_listing(rows):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in rows
        if page_id is not None
    ]
    response_ids = {payload: page_id for page_id, payload in sorted(pages)}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in sorted(pages)
    ]


def test_archive_pages_lists_every_page(spark, sample_dir, tmp_path):
    pages = read_rows(sample_dir, "pages")
    sample_rows = [(page["page_id"] + 10, page["url"], page["html"]) for page in pages]
    table(spark, sample_rows + EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(
        archive_pages(spark, str(tmp_path))
    ) == compute_expected_listing(sample_rows + EDGE_CASE_PAGES)


def test_prevents_header_injection_and_does_not_deduplicate_small_payloads(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "an archive")
    index_df = write_warc(
        table(spark, EDGE_CASE_PAGES[:6], PAGES_SCHEMA),
        archive_dir,
        min_revisit_bytes=4,
    )
    assert collect_sorted_tuples(
        read_warc(index_df, archive_dir), "page_id", "url", "payload"
    )[:4] == [
        (
            1,
            "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit",
            EDGE_CASE_PAGES[0][2].encode(),
        ),
        (2, "about:blank", b""),
        (3, "about:blank", b""),
        (4, "http://a.example/4", None),
    ]


@pytest.mark.parametrize("kind, zone", [("timestamp", UTC), ("timestamp_ntz", None)])
def test_record_date_uses_capture_time_or_falls_back_to_write_time(
    spark, output_dir, kind, zone
):
    # This wall-clock time falls in the session time zone's DST gap.
    captured_at = datetime(2024, 3, 10, 2, 30, 5, 999_999, zone)
    rows = [(1, "a", "same", captured_at), (2, "b", "same", None)]
    pages_df = table(spark, rows, f"{PAGES_SCHEMA}, date {kind}")
    started_at = datetime.now(UTC)
    index_df = write_warc(pages_df, output_dir, captured_at="date")
    (_, revisit_ts), (_, response_ts) = collect_sorted_tuples(
        read_warc(index_df, output_dir), "page_id", "captured_at"
    )
    assert revisit_ts == captured_at.replace(microsecond=0, tzinfo=UTC)
    assert started_at.replace(microsecond=0) <= response_ts <= datetime.now(UTC)


def test_bundles_are_valid_zstd_and_record_lookup_needs_only_its_frame(
    spark, output_dir
):
    rows = [(n, f"http://a.example/{n}", generate_text(100, n)) for n in range(100)]
    index_df = write_warc(
        table(spark, rows, PAGES_SCHEMA),
        output_dir,
        frame_bytes=4000,
        bundle_bytes=30_000,
    )
    bundle_paths = list(Path(output_dir, "bundles").glob("*.warc.zst"))
    streams = [
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes())
        for path in bundle_paths
    ]
    decompressed = [stream.readall() for stream in streams]
    assert len(decompressed) > 2 and all(
        x.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for x in decompressed
    )
    assert sum(x.count(b"WARC-Type: response") for x in decompressed) == 100

    index_row = index_df.filter("frame = 2 AND offset > 0").first()
    # Corrupt the first frame so that any attempt to read it fails.
    with open(Path(output_dir, "bundles", index_row.bundle), "r+b") as file:
        file.write(bytes(100))
    record_df = read_warc(
        index_df.filter(index_df.record_id == index_row.record_id), output_dir
    )
    assert collect_sorted_tuples(record_df, "payload") == [
        (rows[index_row.page_id][2].encode(),)
    ]


def test_seek_table_conforms_to_zstd_seekable_format():
    writer = BundleWriter(buffer := io.BytesIO(), frame_bytes=5)
    assert [writer.add(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    (
        magic,
        size,
        compressed_size_1,
        raw_size_1,
        compressed_size_2,
        raw_size_2,
        *footer,
    ) = struct.unpack("<7IBI", buffer.getvalue()[-33:])
    assert (magic, size, raw_size_1, raw_size_2, *footer) == (
        0x184D2A5E,
        25,
        5,
        1,
        2,
        0,
        0x8F92EAB1,
    )
    assert compressed_size_1 + compressed_size_2 + 33 == len(buffer.getvalue())
    assert BundleReader(buffer).read(0, 2, 3) == b"cde"
    with pytest.raises(ValueError):
        BundleReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_detects_corrupted_payload():
    _, record = build_page_record(
        1, "http://a.example/", b"hello", None, "2024-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_page_record(record.replace(b"hello", b"jello"))

"""Test that WARC archives round-trip exactly. All pages and corrupt files are synthetic."""

import base64
import datetime as dt
import gzip
import hashlib

import pytest

from stockgap.llm.queries import archived_pages
from stockgap.llm.warc import CorruptArchiveError, read_archives, write_archives
from tests.compare import collect_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d" % len(block)
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    nested_record = record(b"inner").decode()
    htmls = [
        "<p>é😀\r\n\r\n\0",
        nested_record,
        None,
        "",
        "<p>é😀\r\n\r\n\0",
        "x" * 3_000_000,
        nested_record,
    ]
    urls = [
        None,
        "http://example.com/\r\nContent-Length: 1",
        *["http://example.com/"] * 5,
    ]
    rows = [(n, urls[n], htmls[n]) for n in (0, 1, 2, 3, 4, 5, 6, 6)] + [
        (None, None, nested_record)
    ]
    with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    original_ids, expected = {0: 4, 1: 6, 2: 3}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, original_ids.get(page_id))
        )
    assert collect_rows(archived_pages(spark, str(tmp_path))) == expected


def test_ignores_records_nested_in_payloads_regardless_of_range_boundaries(
    spark, tmp_path
):
    # The last false match ends where its enclosing record does, so a real record follows it.
    nested_record = record(b"a")
    false_matches = [
        nested_record * 9,
        b"WARC/1.1\r\n" * 30,
        gzip.compress(nested_record),
        nested_record[:-4],
    ]
    blocks = [b"%d %b" % (n, false_matches[n % 4]) for n in range(12)] + [b""]
    (tmp_path / "plain file.warc").write_bytes(b"".join(map(record, blocks)))
    gzip_members = [gzip.compress(record(block), compresslevel=0) for block in blocks]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), range_bytes=400)
    actual = collect_rows(records_df, "file", "offset", "payload")
    assert [payload for *_, payload in actual] == blocks * 2


def test_truncated_archive_raises_in_strict_mode_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"decoy") * 2)[:-9]
    )
    with pytest.raises(
        CorruptArchiveError, match=f"offset {len(record(b'whole'))} of .*cut.warc"
    ):
        read_archives(spark, str(tmp_path))
    assert collect_rows(
        read_archives(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]


def test_duplicates_below_min_size_are_not_written_as_revisits(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_archives(
        pages_df, f"{tmp_path}/out", dt.datetime(2024, 1, 1, tzinfo=dt.UTC), 3
    )
    content = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert content.count(b"WARC-Type: revisit\r\n") == 1
    assert content.count(b"WARC-Date: 2024-01-01T00:00:00Z\r\n") == 4


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []

"""Test WARC I/O against a sequential reader, using synthetic pages and corrupt archives."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest

from crossfoot.llm import queries, warc
from crossfoot.llm.warc_records import BrokenArchiveError, read_records, record_offsets
from tests.support import sort_rows, rows, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_sequentially(data):
    """Parse records sequentially, yielding the offset, length and content block of each."""
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        end = start + int(
            re.search(rb"(?i)\nContent-Length: (\d+)", data[offset:start])[1]
        )
        assert (
            data.startswith(b"WARC/1.", offset) and data[end : end + 4] == b"\r\n\r\n"
        )
        yield offset, end + 4 - offset, data[start:end]
        offset = end + 4


def listing(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            response_ids[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", response_ids[payload]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_ref


def listed(archived_df):
    return rows(
        archived_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def test_sample_pages_round_trip(spark, data_dir, folder):
    pages = [tuple(row.values()) for row in read_table_rows(data_dir, "pages")]

    assert rows(queries.web_archive(spark, data_dir, folder)) == sort_rows(
        listing(pages)
    )
    files = Path(folder).glob("*/part-*")
    assert sum(
        len(list(read_sequentially(file.read_bytes()))) for file in files
    ) == len(pages)


def test_edge_case_pages_round_trip(spark, frame, folder, no_broadcasts):
    nested_payload = "é\r\n\r\n" + (record(b"inner") * 3).decode()
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x y\r\nWARC/1.1", nested_payload),
        (4, "http://a.example/WARC/1.1", nested_payload),
        (5, "http://a.example/long", "WARC/1.1\r\n" + "long " * 300_000),
        *((page_id, "http://a.example/hot", "same") for page_id in range(10, 60)),
    ]
    pages_df = frame(
        PAGE_SCHEMA, *pages, pages[4], (None, "http://a.example/", "no id")
    )
    warc.write_archives(
        pages_df.selectExpr("*", "1 AS original", "2 AS block"), f"{folder}/a"
    )
    archived_df = warc.parse_archived_pages(read_records(spark, f"{folder}/a"))
    restored = {row.page_id: row for row in warc.restore_pages(archived_df).collect()}

    assert listed(archived_df) == sort_rows(listing(pages))
    assert {n: row.html for n, row in restored.items()} == {
        n: html or "" for n, _, html in pages
    }
    assert restored[1].url == restored[2].url == "about:blank"
    assert restored[3].url == "http://a.example/x%20y%0D%0AWARC/1.1"


def test_small_payloads_are_not_deduplicated(spark, frame, folder):
    pages = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abé"), (4, "u", "abé")]
    warc.write_archives(frame(PAGE_SCHEMA, *pages), f"{folder}/a", min_revisit_bytes=4)
    archived_df = warc.parse_archived_pages(read_records(spark, f"{folder}/a"))

    assert listed(archived_df) == list(listing(pages, 4))


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_ignores_records_nested_in_payloads_at_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    rng = random.Random(6)
    valid_record = record(b"real")
    blocks = [
        b"real",
        b"",
        valid_record * 3,
        b"\n" + valid_record[:-4],
        b"\n" + record(b"\n" + valid_record),
        b"\nWARC/1.1\r\nContent-Length: 999999\r\n\r\n",
        b"\nWARC/1.\nWARC/1.",
        rng.randbytes(500),
    ]
    data = b"".join(map(record, [*rng.choices(blocks, k=30), *blocks, blocks[3]]))
    (tmp_path / "one.warc").write_bytes(data)
    (tmp_path / "empty.warc").touch()
    offsets, lengths, expected = zip(*read_sequentially(data))

    assert rows(read_records(spark, str(tmp_path)), "block") == sort_rows(zip(expected))
    offsets_df = record_offsets(spark, str(tmp_path))
    assert rows(offsets_df, "offset", "length") == sort_rows(zip(offsets, lengths))


def test_reads_multi_member_gzip_archive(spark, tmp_path):
    blocks = [b"a", b"b\n" + record(b"inner"), b"c"]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(gzip.compress(record(b)) for b in blocks)
    )

    assert rows(read_records(spark, str(tmp_path)), "block") == list(zip(blocks))


@pytest.mark.parametrize(
    "data",
    [
        record(b"a") + record(b"cut short")[:-6],
        record(b"a")[:-1] + record(b"b"),
        b"no archive",
    ],
)
def test_malformed_archive_raises(spark, tmp_path, data):
    (tmp_path / "broken.warc").write_bytes(data)

    with pytest.raises(BrokenArchiveError, match="broken.warc"):
        read_records(spark, str(tmp_path))


def test_payload_digest_mismatch_raises(spark, frame, tmp_path):
    warc.write_archives(frame(PAGE_SCHEMA, (1, "u", "original")), str(tmp_path / "a"))
    archive_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("a/part-*"))
    (tmp_path / "changed.warc").write_bytes(
        archive_bytes.replace(b"original", b"tampered")
    )

    with pytest.raises(Exception, match="Damaged payload"):
        warc.parse_archived_pages(
            read_records(spark, str(tmp_path / "changed.warc"))
        ).collect()


def test_empty_input_writes_no_records(spark, frame, folder):
    warc.write_archives(frame(PAGE_SCHEMA), f"{folder}/a")

    assert rows(warc.parse_archived_pages(read_records(spark, f"{folder}/a"))) == []

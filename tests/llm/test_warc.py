"""Tests for WARC archives, using synthetic pages, records and corrupt files."""

import base64
import gzip
import hashlib
import random

import pytest

from runlens.llm import queries, warc
from tests.helpers import make_df, sort_nulls_first, records, rows
from tests.llm.corpus import read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def record(record_id, block, record_type="resource", extra_headers=""):
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n{extra_headers}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, base_dir, pages_df):
    warc.write_archives(pages_df, f"{base_dir}/whole", queries.CRAWL_DATE)
    warc.normalise_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
    return warc.read_records(warc.read_index(spark, f"{base_dir}/seekable"))


def normalise(spark, base_dir, files):
    for name, content in files.items():
        (base_dir / "in put" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "in put" / name).write_bytes(content)
    return records(
        warc.normalise_archives(spark, f"{base_dir}/in put", f"{base_dir}/out").orderBy(
            "source"
        )
    )


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\n" + record(9, b"an impostor"),
        random.Random(1).randbytes(3_000_000),
        b"last",
    ]
    source_records = [record(i, block) for i, block in enumerate(blocks)]
    [report] = normalise(
        spark, tmp_path, {"crawl 100%.warc.gz": gzip.compress(b"".join(source_records))}
    )
    assert (report["records"], report["damage"]) == (4, None)

    archive_bytes = (tmp_path / "out" / report["archive"]).read_bytes()
    index_df = warc.read_index(spark, f"{tmp_path}/out")
    assert gzip.decompress(archive_bytes) == b"".join(source_records)
    assert [
        gzip.decompress(archive_bytes[offset : offset + length])
        for offset, length in rows(index_df, "offset", "length")
    ] == source_records
    assert rows(
        warc.read_records(index_df.filter("record_id = '<urn:test:3>'")), "payload"
    ) == [(b"last",)]
    reversed_index_df = index_df.coalesce(1).sortWithinPartitions(
        "offset", ascending=False
    )
    assert [
        row["payload"] for row in records(warc.read_records(reversed_index_df))
    ] == blocks[::-1]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = record(1, b"fine")
    large_record = record(2, random.Random(2).randbytes(500_000))
    files = {
        "a/same.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record),
        "b/same.warc.gz": gzip.compress(valid_record + large_record)[:-5000],
        "c.gz": gzip.compress(valid_record + large_record[:-5000]),
        "d.gz": gzip.compress(valid_record + b"something else"),
        "e.gz": gzip.compress(
            valid_record + b"WARC/1.0\r\nContent-Length: many\r\n\r\n"
        ),
        "f.gz": b"not compressed at all",
    }
    reports = normalise(spark, tmp_path, files)
    assert [(row["records"], bool(row["damage"])) for row in reports] == [
        (2, False),
        *[(1, True)] * 4,
        (0, True),
    ]
    assert (
        rows(warc.read_records(warc.read_index(spark, f"{tmp_path}/out")), "payload")
        == [(b"fine",)] * 6
    )


def test_parses_revisit_records_from_other_crawlers(spark, tmp_path):
    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1('x'))).decode()}\r\n"
    revisit = record(
        1, b"", "revisit", f"{digest_header}WARC-Refers-To:\r\n <urn:test:0>\r\n"
    )
    normalise(spark, tmp_path, {"a.gz": gzip.compress(revisit)})
    records_df = warc.read_records(warc.read_index(spark, f"{tmp_path}/out"))
    assert rows(records_df, "refers_to_record", "payload_digest", "payload") == [
        ("<urn:test:0>", sha1("x"), None)
    ]


def test_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    pages = [
        (-1, "u", large),
        (7, "u", large),
        (3, "v", large),
        (None, "w", large),
        (4, "u", small),
        (5, "u", small),
    ]
    records_df = round_trip(
        spark, tmp_path, make_df(spark, PAGES_SCHEMA, pages).repartition(3)
    )
    assert rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to_page",
        "payload_bytes",
        "payload_digest",
        "payload",
    ) == [
        (None, "revisit", 7, 1000, sha1(large), None),
        (-1, "revisit", 7, 1000, sha1(large), None),
        (3, "revisit", 7, 1000, sha1(large), None),
        (4, "response", None, 999, sha1(small), small.encode()),
        (5, "response", None, 999, sha1(small), small.encode()),
        (7, "response", None, 1000, sha1(large), large.encode()),
    ]
    assert rows(records_df.filter("page_id = 3"), "refers_to_record") == rows(
        records_df.filter("page_id = 7"), "record_id"
    )


def test_round_trips_edge_case_pages(spark, tmp_path):
    long_html = "😀\r\n\r\nWARC/1.1\r\n\x00" * 300_000
    pages = [
        (1, None, None),
        (2, "x\r\nWARC-Type: revisit", ""),
        (2**63 - 1, "é", long_html),
        (2**63 - 1, "é", long_html),
    ]
    colliding_columns_df = make_df(spark, PAGES_SCHEMA, pages).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS original"
    )
    assert rows(
        round_trip(spark, tmp_path, colliding_columns_df),
        "page_id",
        "url",
        "record_type",
        "payload",
    ) == sort_nulls_first(
        [
            (1, "about:blank", "response", b""),
            (2, "x%0D%0AWARC-Type: revisit", "response", b""),
        ]
        + [(2**63 - 1, "é", "response", long_html.encode())] * 2
    )


def test_round_trips_empty_input(spark, tmp_path):
    assert rows(round_trip(spark, tmp_path, make_df(spark, PAGES_SCHEMA, []))) == []


def test_raises_if_output_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))


def test_round_trips_sample_crawl(spark, data_root):
    pages = read_sample_rows(data_root, "pages")
    records_df = queries.archive_round_trip(spark, data_root / "sf0.01")
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in pages
    ]
    assert rows(records_df, "page_id", "payload_bytes", "payload_digest") == sorted(
        expected
    )
    page_id_by_digest = {
        digest: page_id for page_id, size, digest in sorted(expected) if size >= 1000
    }
    assert rows(records_df, "page_id", "record_type", "refers_to") == [
        (
            (i, "response", None)
            if page_id_by_digest.get(digest, i) == i
            else (i, "revisit", page_id_by_digest[digest])
        )
        for i, _, digest in sorted(expected)
    ]

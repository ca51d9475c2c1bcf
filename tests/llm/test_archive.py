"""Round-trip tests for the web archive. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromart.llm import archive, queries, warc
from tests.llm.corpus import VERY_LONG_TEXT, documents, read_sample_rows
from tests.support import sort_rows, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
INJECTED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
ROWS = [
    (1, "https://a.example", INJECTED_WARC_HEADER),
    (9, "https://b.example/x y\r\nWARC-Type: forged", INJECTED_WARC_HEADER),
    (None, "https://c.example", INJECTED_WARC_HEADER),
    (2, None, None),
    (3, "", ""),
    (4, "https://d.example", VERY_LONG_TEXT),
    (4, "https://d.example", VERY_LONG_TEXT),
]


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_deduplicates_payloads_with_revisit_records(spark, tmp_path):
    documents(spark, ROWS, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.page_archive(spark, str(tmp_path), str(tmp_path / "archive"))
    records = [
        (1, INJECTED_WARC_HEADER, 9),
        (9, INJECTED_WARC_HEADER, None),
        (None, INJECTED_WARC_HEADER, 9),
        (2, "", 3),
        (3, "", None),
    ]
    records += [(4, VERY_LONG_TEXT, 4), (4, VERY_LONG_TEXT, None)]
    assert collect_sorted(result) == sort_rows(
        (
            page_id,
            len(html.encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in records
    )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 3
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        queries.page_archive(spark, str(tmp_path), str(tmp_path / "archive"))


def test_sample_with_duplicate_pages_matches_hashlib(spark, sample, tmp_path):
    pages = read_sample_rows(sample, "pages", "page_id", "url", "html")
    pages += [(-n, "https://copy.example", pages[n % 7][2]) for n in range(1, 100)]
    pages += [
        (10**12 + n, "https://copy.example", pages[n][2]) for n in range(0, 40, 3)
    ]
    documents(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    response_ids = {html: page_id for page_id, _, html in sorted(pages)}

    def build_expected_row(page_id, _, html):
        type_and_ref = (
            ("response", None)
            if response_ids[html] == page_id
            else ("revisit", response_ids[html])
        )
        return page_id, len(html.encode()), digest(html), *type_and_ref

    result = queries.page_archive(spark, str(tmp_path))
    assert collect_sorted(result) == sort_rows(
        build_expected_row(*page) for page in pages
    )


def test_warc_export_and_reimport_preserves_records(spark, tmp_path):
    first_archive, warc_dir, second_archive = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    archive.archive_pages(
        documents(spark, ROWS, PAGES_SCHEMA), first_archive, min_revisit_bytes=1
    )
    records = archive.read_archive(spark, first_archive)
    warc.write_warc(records, warc_dir, records_per_file=3)
    archive.archive_records(warc.read_warc(spark, warc_dir), second_archive)
    reimported = archive.read_archive(spark, second_archive)
    assert collect_sorted(reimported.select("head", "payload")) == collect_sorted(
        records.select("head", "payload")
    )

    field_names = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI")
    record_types, record_ids, refers_to_ids, uris = zip(
        *collect_sorted(records.select(*map(warc.field, field_names)))
    )
    assert record_types == ("response",) * 4 + ("revisit",) * 3
    assert len(set(record_ids)) == 7 and set(refers_to_ids[4:]) <= set(record_ids[:4])
    assert {"about:blank", "https://b.example/x%20y%0D%0AWARC-Type:%20forged"} <= set(
        uris
    )


def test_parses_third_party_records_and_rejects_corrupt_files():
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 6\r\n\r\n"
    block = b"\xff\r\n\r\n\x00"
    record = header + block + b"\r\n\r\n"
    for content in (record * 2, gzip.compress(record) * 2):
        assert list(warc.split_records(content)) == [(header, block)] * 2
    assert list(warc.split_records(b"")) == []
    for content in (record[:-1], record[:20], record + b"junk"):
        with pytest.raises(ValueError, match="WARC record"):
            list(warc.split_records(content))


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    archive.archive_pages(documents(spark, ROWS[:1], PAGES_SCHEMA), str(tmp_path))
    (part_file,) = [
        p for p in tmp_path.glob("payloads/part-*") if pq.read_metadata(p).num_rows
    ]
    pq.write_table(
        pq.read_table(part_file).set_column(1, "payload", pa.array([b"damaged"])),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    for column in ("payload", "content", "content_bytes", "content_sha1"):
        with pytest.raises(Exception, match="missing or damaged"):
            archive.read_archive(spark, str(tmp_path)).select(column).collect()


def test_digest_collision_aborts_archive_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda: F.lit(b"\xab"))
    with pytest.raises(ValueError, match="share the digest AB"):
        archive.archive_pages(documents(spark, ROWS, PAGES_SCHEMA), str(tmp_path))
    assert not (tmp_path / "heads").exists()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive.archive_pages(documents(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert archive.read_archive(spark, str(tmp_path)).isEmpty()

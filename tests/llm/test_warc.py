"""Test WARC round trips through the chunk table, revisit records and corrupt archives."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, desc

from pitchflow.llm import queries, warc
from pitchflow.llm.cross_checks import ARCHIVED_PAGES_SQL
from pitchflow.llm.warc_format import WarcError, read_records, write_records
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb, collect_records, values

# Synthetic third-party archive: WARC 1.0, uncompressed, with a folded header and an incorrect digest.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: text/plain;\r\n charset=ascii\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Payload-Digest: sha1:"
    + b"A" * 32
    + b"\r\n"
    b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_deduplicates_large_payloads(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (None, large_html),
        (-3, large_html),
        (8, large_html),
        (8, large_html),
        (1, small_html),
        (2, small_html),
        (4, None),
        (5, ""),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(page_id, None, html) for page_id, html in rows])
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = values(
        queries.archived_pages(spark, str(tmp_path)).drop("n_chunks", "intact")
    )
    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 8) if page_id in (None, -3) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_chunks_have_cumulative_digests_and_can_be_rewritten(spark, tmp_path):
    # The first page is synthetic: its body mimics a record boundary and its URL attempts header injection.
    rows = [
        (1, "http://example.com/a\r\nX: y", "\r\n\r\nWARC/1.1\r\n"),
        (2, "http://example.com/ü", generate_text(90_000, 1)),
    ]
    records_df = warc.build_page_records(
        make_pages_df(spark, rows), captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    first_dir = str(tmp_path / "first 100%")
    second_dir = str(tmp_path / "second")
    assert warc.write_archives(warc.chunk_records(records_df, 7_000), first_dir) == 2
    reversed_df = warc.read_archives(spark, first_dir, 50_000).orderBy(desc("chunk_no"))
    assert warc.write_archives(warc.sort_chunks_for_write(reversed_df), second_dir) == 2

    chunks = collect_records(
        warc.read_archives(spark, second_dir, 10_000).orderBy("record_id", "chunk_no")
    )
    payloads = {}
    for chunk in chunks:
        payloads[chunk["url"]] = payload_prefix = (
            payloads.get(chunk["url"], b"") + chunk["data"]
        )
        assert (
            len(chunk["data"]) <= 10_000
            and chunk["digest"] == hashlib.sha1(payload_prefix).hexdigest()
        )
        assert (
            chunk["is_last"]
            == (len(payload_prefix) == chunk["payload_bytes"])
            == bool(chunk["intact"])
        )
    assert payloads == {
        url.replace("\r\n", "%0D%0A"): html.encode() for _, url, html in rows
    }
    for archive in (tmp_path / "second").iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <"
        )
    assert chunks[0]["date"] == "2025-01-02T00:00:00Z"
    with pytest.raises(FileExistsError):
        warc.write_archives(reversed_df, second_dir)


def test_long_pages_are_chunked_and_hashed_before_revisit_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchflow.llm.rows.HOT_KEYS", 1)
    first_html, second_html, unique_html = (
        generate_text(2_000, seed) for seed in range(3)
    )
    rows = [
        (9, first_html),
        (10, first_html),
        (10, first_html),
        (3, second_html),
        (4, second_html),
        (5, unique_html),
        (6, ""),
    ]
    chunks_df = warc.chunk_records(
        warc.build_page_records(
            make_pages_df(spark, [(page_id, None, html) for page_id, html in rows])
        ),
        1_000,
    )
    for chunk in collect_records(
        chunks_df.withColumn("page_id", warc.parse_page_id("record_id"))
    ):
        payload_prefix = dict(rows)[chunk["page_id"]].encode()[
            : 1_000 * (chunk["chunk_no"] + 1)
        ]
        assert (
            len(chunk["data"]) <= 1_000
            and chunk["digest"] == hashlib.sha1(payload_prefix).hexdigest()
        )

    archive_dir = str(tmp_path / "archives")
    assert warc.write_archives(warc.mark_revisits(chunks_df), archive_dir) == len(rows)
    archived_df = warc.read_archives(spark, archive_dir)
    actual_df = archived_df.select(
        warc.parse_page_id("record_id"),
        warc.parse_page_id("refers_to"),
        col("data").cast("string"),
    )
    revisit_targets = {9: 10, 3: 4}
    expected = [
        (
            page_id,
            revisit_targets.get(page_id),
            "" if page_id in revisit_targets else html,
        )
        for page_id, html in rows
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_reads_third_party_archive(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    assert values(
        warc.read_archives(spark, str(tmp_path)),
        "record_id",
        "content_type",
        "data",
        "intact",
    ) == [
        ("urn:x:1", "text/plain; charset=ascii", b"hello", None),
        ("urn:x:2", None, b"hi", False),
    ]


def test_raises_on_corrupt_archives_and_missing_chunks():
    for corrupt_archive in (
        THIRD_PARTY_WARC[:-5],
        THIRD_PARTY_WARC[3:],
        THIRD_PARTY_WARC[:40],
    ):
        with pytest.raises(WarcError):
            list(read_records(io.BytesIO(corrupt_archive), 100))
    chunks = list(read_records(io.BytesIO(THIRD_PARTY_WARC), 2))
    for incomplete_chunks in (chunks[1:], chunks[:2], [chunks[0], chunks[2]]):
        with pytest.raises(WarcError):
            write_records(incomplete_chunks, io.BytesIO(), 1)


def test_empty_table(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.chunk_records(warc.build_page_records(make_pages_df(spark, []))),
            str(tmp_path / "none"),
        )
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []

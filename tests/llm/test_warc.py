"""Test WARC round trips and check the file format without the library's reader. Corrupt files are synthetic."""

from __future__ import annotations

import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from fleetvitals.llm import expected_sql, queries, warc
from tests.llm.support import EDGE_CASE_TEXTS, run_duckdb, make_df, write_corpus
from tests.support import assert_tables_equal, data_dir, records, collect_tuples


def decompress_records(path: Path) -> list[bytes]:
    """Independently decompress each zstd frame that follows the dictionary frame."""
    data = path.read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:end]))
    remaining = data[end:]
    frames = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        frames.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return frames


def test_round_trip_query_matches_reference_sql(spark, tmp_path):
    rows = [
        (i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:5])
    ]
    for corpus_dir in (data_dir("sf0.01"), write_corpus(tmp_path, pages=rows)):
        assert_tables_equal(
            queries.warc_round_trip(spark, corpus_dir),
            run_duckdb(corpus_dir, expected_sql.ARCHIVED_PAYLOADS_SQL),
        )


def test_payloads_and_urls_round_trip(spark, tmp_path, cluster_like):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: x", warc_like_payload),
        (2, None, warc_like_payload),
        (2, None, warc_like_payload),
        (None, "", warc_like_payload),
    ]
    rows += [(4, "http://b.example/", "ab"), (5, "http://c.example/", "ab")]
    warc.write_archive(
        make_df(spark, "pages", rows, "payload key original"),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    assert collect_tuples(
        warc.read_archive(spark, str(tmp_path)),
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
    ) == [
        (1, "http://a.example/é%20x%0D%0AWARC-Type:%20x", "revisit", 2, None),
        *[(2, "about:blank", "response", None, warc_like_payload.encode())] * 2,
        (4, "http://b.example/", "response", None, b"ab"),
        (5, "http://c.example/", "response", None, b"ab"),
        (None, "about:blank", "revisit", 2, None),
    ]


def test_writes_one_frame_per_record_and_dictionary_improves_compression(
    spark, tmp_path
):
    pages = queries.read_corpus(spark, data_dir("sf0.01"), "pages")
    warc_date = datetime(2025, 9, 1, tzinfo=UTC)
    manifest = records(
        warc.write_archive(
            pages, str(tmp_path), warc_date, dictionary_bytes=2**14, file_bytes=100_000
        )
    )
    records_by_file = [
        decompress_records(tmp_path / entry["file"]) for entry in manifest
    ]
    assert len(manifest) > 1
    assert [len(warc_records) for warc_records in records_by_file] == [
        entry["records"] for entry in manifest
    ]
    warc_records = sum(records_by_file, [])
    assert len(warc_records) == pages.count()
    assert all(
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-09-01T00:00:00Z" in record
        for record in warc_records
    )
    assert sum(entry["size_bytes"] for entry in manifest) < 0.85 * sum(
        len(zstandard.compress(record)) for record in warc_records
    )


def test_reader_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    pages = make_df(
        spark, "pages", [(i, None, f"page {i}") for i in range(20)]
    ).coalesce(1)
    ((filename,),) = collect_tuples(warc.write_archive(pages, str(tmp_path)), "file")
    data = (tmp_path / filename).read_bytes()
    (tmp_path / "lost.warc.zst").write_bytes(data)
    assert warc.read_archive(spark, str(tmp_path)).count() == 20
    (tmp_path / filename).write_bytes(data[:-30])
    with pytest.raises(PythonException, match="19 of 20 records"):
        warc.read_archive(spark, str(tmp_path)).count()
    with pytest.raises(ValueError, match="dictionary"):
        next(warc.read_records(io.BytesIO(data[8:])))

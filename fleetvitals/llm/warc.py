"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary, followed by one frame per record. Each
record can therefore be read independently, while headers and markup shared between records still compress well.
Identical payloads are stored once, and the duplicates are written as revisit records.

Each task streams its own files, using names unique to the task attempt. Only files listed in the manifest that Spark
commits belong to the archive, so failed, retried or speculative tasks cannot add partial or duplicate data.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from fleetvitals.llm.batches import bounded_slices
from fleetvitals.llm.sampling import bounded_sample
from fleetvitals.runtime import join_lookup, materialize
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.task_io import resolve_filesystem

# The magic number of the skippable frame that the WARC Zstandard specification reserves for the dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"

_MANIFEST_SCHEMA = "file string, records bigint, size_bytes bigint"
_RECORD_COLUMN_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 * 2**10,
    compression_level: int = 3,
    file_bytes: int = 2**30,
    sample_bytes: int = 2**15,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive and return its manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the largest id are written as responses and the rest as revisits, with null ids sorting
    lowest. A null URL is written as ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Other columns are ignored, and empty input produces no WARC files.

    The dictionary is trained on the first ``sample_bytes`` of up to ``sample_records`` records; the records themselves
    are always written in full. Output rolls over to a new file once the current one reaches ``file_bytes``.
    """
    spark = pages.sparkSession
    root_uri = Folder(pages.sparkSession, folder).uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    rows = pages.select(col("page_id").cast("bigint"), "url", payload)
    dictionary = _build_dictionary(
        rows, date, sample_records, sample_bytes, dictionary_bytes
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, compression_dict, write_checksum=True
        )
        frames = (
            compressor.compress(_serialize_record(date, **row))
            for row in _iter_rows(batches)
        )
        fs, base_path = resolve_filesystem(root_uri)
        for first_frame in frames:
            file_name = f"{uuid.uuid4().hex}.warc.zst"
            record_count = 0
            fs.create_dir(base_path)
            with fs.open_output_stream(
                f"{base_path}/{file_name}", compression=None, buffer_size=2**20
            ) as stream:
                bytes_written = stream.write(_build_dictionary_frame(dictionary))
                for frame in chain([first_frame], frames):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + stream.write(frame),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [record_count],
                    "size_bytes": [bytes_written],
                }
            )

    _with_originals(rows, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{root_uri}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root_uri}/manifest")


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all records from the files listed in the manifest, streaming each file in a single task.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to`` (the revisited page),
    ``payload`` (null for revisits), and the ``payload_bytes`` and base32 SHA-1 ``payload_digest`` of the full payload.
    The read fails if a file's record count differs from the manifest or a payload does not match its digest.
    """
    root_uri = Folder(spark, folder).uri
    schema = pa.schema(
        {
            name: dtype
            for name, dtype in _RECORD_COLUMN_TYPES.items()
            if with_payloads or name != "payload"
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            buffered_rows = []
            buffered_bytes = 0
            record_count = 0
            with fs.open_input_stream(
                f"{base_path}/{entry['file']}", compression=None
            ) as stream:
                for headers, block in read_records(stream):
                    buffered_rows.append(_record_to_row(headers, block))
                    buffered_bytes, record_count = (
                        buffered_bytes + len(block) + 1024,
                        record_count + 1,
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                        buffered_rows, buffered_bytes = [], 0
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} holds {record_count} of {entry['records']} records."
                )
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root_uri}/manifest")
    schema_ddl = ", ".join(
        f"{field.name} {'bigint' if field.type == pa.int64() else field.type}"
        for field in schema
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema_ddl
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and content block. The dictionary frame must come first."""
    frame_header = stream.read(8)
    if frame_header[:4] != DICTIONARY_MAGIC:
        raise ValueError("The file does not start with a dictionary frame.")
    dictionary = stream.read(int.from_bytes(frame_header[4:], "little"))
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    reader = io.BufferedReader(
        decompressor.stream_reader(stream, read_across_frames=True, closefd=False),
        2**16,
    )
    while version := reader.readline():
        header_fields = []
        while (line := reader.readline()).strip():
            header_fields.append(line.decode().partition(":"))
        headers = {
            name.lower(): value.strip(" \r\n") for name, _, value in header_fields
        }
        block = reader.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or reader.read(4) != b"\r\n\r\n":
            raise ValueError("A record is cut off or malformed.")
        yield headers, block


def _with_originals(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` (``page_id``, ``url``) that each revisit refers to. The lookup holds only duplicate payloads."""
    # SHA-1 has known collisions, so deduplicate on SHA-256 rather than on the digest stored in the record.
    keyed = rows.withColumn("key", unhex(sha2("payload", 256)))
    eligible = keyed.filter(length("payload") >= min_revisit_bytes)
    latest_page = F.max(F.struct("page_id", "url"))
    payload_groups = eligible.groupBy("key").agg(
        latest_page.alias("original"), count("*").alias("rows")
    )
    joined = join_lookup(
        keyed,
        materialize(payload_groups.filter(col("rows") > 1).drop("rows")),
        ["key"],
        "left",
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return joined.select(
        *rows.columns, when(is_revisit, col("original")).alias("original")
    )


def _build_dictionary(
    rows: DataFrame,
    date: str,
    sample_records: int,
    sample_bytes: int,
    dictionary_bytes: int,
) -> bytes:
    truncated = rows.withColumns(
        {name: substring(name, 1, sample_bytes) for name in ("url", "payload")}
    )
    sample = bounded_sample(truncated, sample_records, col("page_id")).collect()
    records = [
        _serialize_record(date, row.page_id, row.url, bytes(row.payload))
        for row in sample
    ]
    # Add empty revisit records so the dictionary covers their headers and training has enough samples on small inputs.
    records += [
        _serialize_record(date, page_id, None, b"", {"page_id": 0, "url": None})
        for page_id in range(32)
    ]
    return zstandard.train_dictionary(dictionary_bytes, records, k=512, d=8).as_bytes()


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch["payload"]).to_numpy(), _BATCH_BYTES
        ):
            yield from batch[chunk].to_pylist()


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _payload_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    )
    return b"".join(
        (b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n")
    )


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    payload_bytes = len(payload)
    if headers["warc-type"] == "revisit":
        payload = None
        payload_bytes = int(
            re.search(rb"(?i)\ncontent-length: *(\d+)", http_headers)[1]
        )
    elif _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    header_values = (
        headers[f"warc-{name}"] for name in ("target-uri", "type", "record-id")
    )
    return dict(
        zip(
            _RECORD_COLUMN_TYPES,
            (page_id, *header_values, refers_to, payload, payload_bytes, digest),
        )
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _DEFAULT_TARGET_URI
    )

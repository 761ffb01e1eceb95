"""Read and write WARC 1.1 web archives with Zstandard dictionary compression (`.warc.zst`).

Each file begins with a skippable frame containing a dictionary trained on the archive's own records.
Each record is a separate frame, so it can be read by offset, and the dictionary recovers most of the compression
ratio lost by compressing small records independently. Payloads are deduplicated using revisit records.
"""

import hashlib
import itertools
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, substring
from pyspark.sql.pandas.types import from_arrow_schema

from rackpulse.llm.corpus import bounded_sample
from rackpulse.llm.files import (
    open_file,
    publish_file,
    read_manifest,
    ensure_no_existing_output,
    repartition_manifest,
    write_manifest,
)
from rackpulse.sources.workspace import materialize, staging_folder

# Values defined by the WARC 1.1 and WARC Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_SAMPLE_CHARACTERS = 16384
_MIN_SAMPLES = 32
_READ_BYTES = 1 << 14
_BYTES_PER_BATCH = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _build_warcinfo_record(date: str, stem: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, stem),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: rackpulse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if the page has an `original`."""
    payload = page["html"].encode()
    original = page.get("original")
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, header.encode() + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields, header.encode())


def _train_dictionary(
    pages_df: DataFrame, date: str, size: int, max_records: int, compression_level: int
) -> bytes:
    truncated_df = pages_df.withColumns(
        {name: substring(name, 1, _SAMPLE_CHARACTERS) for name in ("url", "html")}
    )
    samples = [
        _build_page_record(page, date)
        for page in bounded_sample(truncated_df, "page_id", max_records)
        .toArrow()
        .to_pylist()
    ]
    samples.append(_build_warcinfo_record(date, ""))
    # Dictionary training fails with too few samples, so repeat them for very small archives.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, level=compression_level
    ).as_bytes()


def _with_revisit_targets(
    pages_df: DataFrame, min_bytes: int, staging_dir: str
) -> DataFrame:
    """Add `original`, the page each duplicate refers to. Payloads are never grouped or joined by digest alone."""
    eligible_df = pages_df.where(
        (octet_length("html") >= min_bytes) & col("page_id").isNotNull()
    )
    digests_df = materialize(
        eligible_df.select("page_id", "url", "digest"), f"{staging_dir}/digests"
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    duplicate_groups_df = materialize(
        groups_df.where(col("last_id") > col("original.page_id")),
        f"{staging_dir}/repeated",
    )
    duplicates_df = digests_df.join(duplicate_groups_df, "digest").where(
        col("page_id") > col("original.page_id")
    )
    revisits_df = materialize(
        duplicates_df.select("page_id", "digest", "original").distinct(),
        f"{staging_dir}/revisits",
    )
    return pages_df.join(revisits_df, ["page_id", "digest"], "left")


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 112_640,
    dictionary_records: int = 2000,
    compression_level: int = 3,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new shared folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as the response and
    larger ones as revisits. The dictionary is trained on prefixes of `dictionary_records` hash-sampled records.
    A file rolls over after the record that reaches `file_bytes`. Returns the manifest: `file` and `n_bytes`.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Spaces, control characters
    and non-ASCII characters in URLs are percent-encoded. Rows that tie for the smallest id and rows with a null id
    are all written as responses. Payloads are never truncated. Empty input produces no files. Other columns are
    ignored.
    """
    spark = pages_df.sparkSession
    ensure_no_existing_output(spark, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = coalesce(col("html").cast("string"), lit(""))
    typed_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), html.alias("html")
    )
    pages_df = typed_df.withColumn("digest", sha2("html", 256))
    dictionary = _train_dictionary(
        pages_df, date, dictionary_bytes, dictionary_records, compression_level
    )

    def iter_frames(stem: str, records: Iterator[bytes]) -> Iterator[bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        )
        compressed_dict = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        ).compress(dictionary)
        yield struct.pack(
            "<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict)
        ) + compressed_dict
        yield compressor.compress(_build_warcinfo_record(date, stem))
        bytes_written = 0
        for record in records:
            yield (frame := compressor.compress(record))
            if (bytes_written := bytes_written + len(frame)) >= file_bytes:
                return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page.as_py(), date)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for file_index, first_record in enumerate(records):
            stem = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}"
            file_name, n_bytes = publish_file(
                folder,
                stem,
                ".warc.zst",
                iter_frames(stem, itertools.chain([first_record], records)),
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, "n_bytes": n_bytes}])

    with staging_folder(spark) as staging_dir:
        annotated_df = _with_revisit_targets(pages_df, min_revisit_bytes, staging_dir)
        return write_manifest(
            annotated_df.mapInArrow(write_files, "file string, n_bytes long"), folder
        )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _parse_page_record(record: bytes) -> dict:
    """Parse a page record into a row. For responses, measure the payload and verify its digest."""
    warc_header, body = record.split(_BLANK_LINE, 1)
    fields = _parse_header_fields(warc_header)
    http_header, payload = body[: int(fields["Content-Length"])].split(_BLANK_LINE, 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(_parse_header_fields(http_header)["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def read_records(
    folder: str, file_name: str, offset: int | None = None
) -> Iterator[dict]:
    """Yield a file's page records, optionally starting from the record at `offset`. Raises on corrupt data."""
    with open_file(folder, file_name) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{file_name} does not begin with a dictionary")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
        )
        if offset is not None:
            file.seek(offset)
        buffer = b""
        while buffer := buffer or file.read(_READ_BYTES):
            offset, frame_decoder = (
                file.tell() - len(buffer),
                decompressor.decompressobj(),
            )
            chunks = [frame_decoder.decompress(buffer)]
            while not frame_decoder.eof:
                if not (buffer := file.read(_READ_BYTES)):
                    raise ValueError(f"{file_name} ends inside a record")
                chunks.append(frame_decoder.decompress(buffer))
            buffer, record = frame_decoder.unused_data, b"".join(chunks)
            if not record.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo"):
                yield {
                    **_parse_page_record(record),
                    "file": file_name,
                    "offset": offset,
                }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records from a folder written by `write_warc`.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes` and `payload_digest` of the
    full payload, `payload` (null for revisits), and the record's `file` and `offset`.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            for row in read_records(folder, file_name):
                rows.append(row)
                if (
                    batch_bytes := batch_bytes
                    + row["payload_bytes"]
                    + len(row["url"])
                    + len(file_name)
                ) >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest_df = repartition_manifest(
        read_manifest(spark, folder).select("file"), files_per_task=1
    )
    return manifest_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))

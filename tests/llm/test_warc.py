import hashlib
import re
import struct

import pyarrow as pa
import pytest
import zstandard

from rackpulse.llm.warc import read_records, read_warc, write_warc
from tests.llm.samples import create_test_df, edge_case_rows, generate_text, sort_rows


def create_pages_df(spark, rows: list[tuple]):
    return create_test_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    results = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        eligible = len(payload) >= 100 and page_id is not None
        earlier_ids = [
            other_id
            for other_id, _, other_html in rows
            if eligible
            and other_html == html
            and other_id is not None
            and other_id < page_id
        ]
        type_and_ref = (
            ("revisit", min(earlier_ids)) if earlier_ids else ("response", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        results.append(
            (
                page_id,
                *type_and_ref,
                len(payload),
                digest,
                None if earlier_ids else payload,
            )
        )
    return sort_rows(results)


def test_round_trip_with_revisits(spark, tmp_path):
    # The pages that mimic WARC syntax are synthetic test data.
    payloads = [
        "é" * 50,
        "é" * 49 + "e",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n" * 4,
        generate_text(1, 100),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
        "http://example.org/é?q=%20",
    ]
    rows = [
        (
            900 - n,
            urls[n % 4],
            payloads[min(n % 7, 3)] if n % 5 else generate_text(n, 50),
        )
        for n in range(300)
    ]
    rows += [
        (page_id, "http://example.org/", html) for page_id, html in edge_case_rows()
    ]
    assert (
        write_warc(create_pages_df(spark, rows), str(tmp_path), file_bytes=5000).count()
        > 3
    )

    records_df = read_warc(spark, str(tmp_path))
    assert sort_rows(records_df.drop("url", "file", "offset")) == brute_force(rows)
    records = records_df.collect()
    assert {"about:blank", "http://example.org/%C3%A9?q=%20"} <= {
        record.url for record in records
    }
    for record in records[::37]:
        assert (
            next(read_records(str(tmp_path), record.file, record.offset))
            == record.asDict()
        )


def test_files_conform_to_warc_zstd_format_and_dictionary_improves_compression(
    spark, medium_archive, tmp_path
):
    pages_df = spark.read.parquet(f"{medium_archive}/pages.parquet")
    duplicated_df = pages_df.union(
        pages_df.withColumn("page_id", pages_df.page_id + 1_000_000)
    ).coalesce(1)
    content = (
        tmp_path / write_warc(duplicated_df, str(tmp_path)).first().file
    ).read_bytes()

    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining = content[8 + size :]
    records = []
    while remaining:
        header = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(record := decompressor.decompress(remaining))
        assert (header.dict_id, header.has_checksum, header.content_size) == (
            dictionary.dict_id(),
            True,
            len(record),
        )
        fields, block = record.split(b"\r\n\r\n", 1)
        assert fields.startswith(b"WARC/1.1\r\n") and fields.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        remaining = decompressor.unused_data

    decompressed = b"".join(records)
    response_ids = re.findall(
        rb"WARC-Type: response\r\nWARC-Record-ID: (\S+)", decompressed
    )
    assert sorted(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) == sorted(
        response_ids
    )
    assert len(records) == 1 + 2 * pages_df.count()
    assert len(content) < 0.85 * sum(
        len(zstandard.compress(record, 3)) for record in records
    )


def test_ignores_files_not_in_manifest_and_rejects_truncated_file(spark, tmp_path):
    filename = (
        write_warc(create_pages_df(spark, [(1, None, None)]), str(tmp_path))
        .first()
        .file
    )
    # Simulate a partial file left behind by a lost task.
    (tmp_path / "leftover.warc.zst").write_bytes(
        (tmp_path / filename).read_bytes()[:-5]
    )
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="ends inside a record"):
        list(read_records(str(tmp_path), "leftover.warc.zst"))


def test_uncommitted_directory_raises_and_empty_table_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []

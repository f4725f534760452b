import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rackwatt.llm import warc
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, prose

CRAWLED_AT = "2024-05-01T00:00:00Z"


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nX-Note: é\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, output):
    bodies = [
        *EDGE_CASE_TEXTS,
        prose("long", 100_000),
        "HTTP/1.1 inner\r\n\r\nWARC-Type: revisit\r\n\r\n",
    ] * 3
    rows = [(i - 5, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]
    warc.archive_pages(
        make_pages_df(spark, [*rows, rows[-1], (None, None, "no id")]),
        output,
        CRAWLED_AT,
    )

    response_id_by_body = {body or "": page_id for page_id, _, body in rows}
    expected = []
    for page_id, url, body in rows:
        content = (body or "").encode()
        response_id = response_id_by_body[body or ""]
        record_fields = (
            ("response", None, content)
            if page_id == response_id
            else ("revisit", response_id, b"")
        )
        expected.append(
            (
                page_id,
                url,
                *record_fields,
                content,
                base64.b32encode(hashlib.sha1(content).digest()).decode(),
            )
        )
    parsed = warc.parse_records(warc.read_archive(spark, output))
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "content",
        warc.sha1_base32(col("content")),
    )
    assert sorted(map(tuple, parsed.select(*columns).collect())) == expected
    assert spark.read.parquet(f"{output}/payloads").count() == len(response_id_by_body)


def test_url_cannot_inject_header_fields(spark, output):
    # The second URL is a synthetic CRLF injection that looks like two header lines.
    warc.archive_pages(
        make_pages_df(spark, [(1, None, "a"), (1, "x\r\nWARC-Type: y", "b")]),
        output,
        CRAWLED_AT,
    )
    rows = (
        warc.parse_records(warc.read_archive(spark, output))
        .select("url", "record_type")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        ("about:blank", "response"),
        ("x%0D%0AWARC-Type:%20y", "response"),
    ]


def test_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 3
    records = [
        record("warcinfo", b"software: test\r\n"),
        record("response", b"HTTP/1.1 200 OK\r\nServer: one\r\n\r\n" + image),
        record("response", b"HTTP/1.0 200 OK\r\nServer: \xff\r\n\r\n" + image),
        record("response", b"HTTP/1.1 304 Not Modified\r\n"),
        *[record("resource", b"")] * 2,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/archive/payloads")
        .where(col("payload") == image)
        .count()
        == 1
    )
    warc.write_warc_files(
        warc.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )
    assert sorted(
        row.record for row in warc.read_warc_files(spark, f"{tmp_path}/out").collect()
    ) == sorted(records)


def test_page_records_have_correct_content_length(spark, tmp_path):
    warc.archive_pages(
        make_pages_df(spark, [(1, "u", "é"), (2, "u", "é"), (3, "u", None)]),
        f"{tmp_path}/archive",
        CRAWLED_AT,
    )
    records = warc.read_archive(spark, f"{tmp_path}/archive").select("record")
    warc.write_warc_files(records, f"{tmp_path}/out")
    assert sorted(warc.read_warc_files(spark, f"{tmp_path}/out").collect()) == sorted(
        records.collect()
    )


def test_read_archive_raises_on_corrupted_payload(spark, tmp_path):
    warc.archive_pages(
        make_pages_df(spark, [(1, "u", "original")]), f"{tmp_path}/good", CRAWLED_AT
    )
    # Simulate corruption by replacing the stored payload.
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads")
    payloads.withColumn("payload", lit(b"altered")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    Path(tmp_path, "bad/heads").symlink_to(tmp_path / "good/heads")
    with pytest.raises(Exception, match="no intact payload"):
        warc.read_archive(spark, f"{tmp_path}/bad").collect()


def test_empty_input_writes_empty_archive(spark, output):
    warc.archive_pages(make_pages_df(spark, []), output, CRAWLED_AT)
    assert warc.parse_records(warc.read_archive(spark, output)).collect() == []

"""A content-addressed archive of WARC records.

The archive is a directory with two Parquet tables. ``payloads`` holds the deduplicated payloads, keyed by SHA-256.
``heads`` holds each record's raw header bytes (the WARC header and any HTTP header) and its payload's content
address. Joining the two reconstructs the records byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    encode,
    endswith,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from rackwatt.frames import evaluate_once
from rackwatt.llm.corpus import stored, text_or_empty, write_parquet

_HEADER_TERMINATOR = "\r\n\r\n"
# The WARC 1.1 profile URI for a revisit whose payload is identical to that of the record it refers to.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"
_RECORDS_PER_BATCH = 256


def archive_pages(pages: DataFrame, path: str, crawled_at: str) -> None:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to a new archive, dated ``crawled_at``.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of any size, the one with the highest id
    becomes the ``response`` record and the others become ``revisit`` records.

    Null HTML becomes an empty payload, and long pages are not truncated. A null URL becomes ``about:blank``, and URL
    whitespace is percent-encoded. Identical rows are deduplicated, while distinct rows sharing an id each get a record.
    Rows with a null id are dropped, other columns are ignored, and empty input produces an empty archive.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = (
        pages.where("page_id IS NOT NULL")
        .select("page_id", "url", payload)
        .withColumn("address", _content_address())
    )
    metadata_columns = sha1_base32(col("payload")).alias("digest"), length(
        "payload"
    ).alias("bytes")
    metadata = stored(
        pages.select("page_id", "url", "address", *metadata_columns).distinct(),
        "page-digests",
    )
    responses = stored(
        metadata.groupBy("address").agg(F.max("page_id").alias("response_id")),
        "responses",
    )
    metadata = metadata.join(responses, "address").withColumn(
        "inline", col("page_id") == col("response_id")
    )
    _write(metadata.withColumn("head", _build_page_headers(crawled_at)), pages, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write complete WARC records from the binary column ``record`` to a new archive.

    Duplicate records are kept and null records are dropped. A record without a trailing blank line raises an error.
    """
    parsed = parse_records(records.select("record").where("record IS NOT NULL"))
    is_complete = endswith("record", lit(_HEADER_TERMINATOR.encode())) & (
        length("head") + 4 <= length("record")
    )
    inline = when(is_complete, True).otherwise(
        raise_error(lit("A WARC record is cut short."))
    )
    parsed = parsed.withColumns({"address": _content_address(), "inline": inline})
    _write(parsed, parsed, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived ``record`` with its payload as ``content``. Revisited pages get the response's payload.

    A payload that is missing or does not hash to its content address raises an error.
    """
    headers = spark.read.schema("head binary, address binary, inline boolean").parquet(
        f"{path}/heads"
    )
    joined = headers.join(_read_payloads(spark, path), "address", "left")
    integrity_error = raise_error(
        concat(lit("The archive has no intact payload "), F.hex("address"))
    )
    joined = joined.withColumn(
        "content",
        when(_content_address() == col("address"), col("payload")).otherwise(
            integrity_error
        ),
    )
    inline_payload = when(col("inline"), col("content")).otherwise(lit(b""))
    return joined.select(
        concat("head", inline_payload, lit(_HEADER_TERMINATOR.encode())).alias(
            "record"
        ),
        "content",
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record``, adding ``head``, ``payload``, ``record_type``, ``url``, ``page_id`` and ``refers_to``.

    The last two are page ids, and are null for records not written by ``archive_pages``.
    """
    # Latin-1 has one character per byte, so character offsets equal byte offsets in the record.
    warc_header_pattern = r"(?s)\A.*?\r\n\r\n"
    with_headers = evaluate_once(
        records.select(struct("*").alias("row")),
        head=rf"regexp_extract(decode(row.record, 'ISO-8859-1'), r'{warc_header_pattern}(?:HTTP/.*?\r\n\r\n(?=.{{4}}))?', 0)",
    )
    header_bytes = encode("head", "ISO-8859-1")
    warc_header = regexp_extract(header_bytes.cast("string"), warc_header_pattern, 0)

    def extract_field(name: str) -> Column:
        return nullif(
            regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit("")
        )

    parsed_columns = {
        "head": header_bytes,
        "payload": substring(
            "row.record", length("head") + 1, length("row.record") - length("head") - 4
        ),
        "record_type": extract_field("WARC-Type"),
        "url": extract_field("WARC-Target-URI"),
        "page_id": regexp_extract(
            extract_field("WARC-Record-ID"), _PAGE_ID_PATTERN, 1
        ).try_cast("long"),
        "refers_to": regexp_extract(
            extract_field("WARC-Refers-To"), _PAGE_ID_PATTERN, 1
        ).try_cast("long"),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in records.columns
        if name.lower() not in parsed_columns
    )
    return with_headers.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in parsed_columns.items()),
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the binary column ``record`` to a new directory, as one gzip-compressed WARC file per partition."""
    unterminated = substring("record", 1, length("record") - 4).cast("string")
    records.select(unterminated).write.text(
        path, compression="gzip", lineSep=_HEADER_TERMINATOR
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip-compressed WARC files into a ``record`` column. Each task holds one raw file at a time."""

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for content in batch["content"]
            for record in _iter_records(content.as_py())
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch({"record": pa.array(chunk, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_records, "record binary")
    )


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32, the format used for WARC digests."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    # Deduplicate on the payload bytes, so a hash collision stores both payloads and is detected below.
    write_parquet(payloads.select("address", "payload").distinct(), f"{path}/payloads")
    if (
        not _read_payloads(headers.sparkSession, path)
        .groupBy("address")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        raise ValueError("Different payloads have the same SHA-256.")
    write_parquet(headers.select("head", "address", "inline"), f"{path}/heads")


def _build_page_headers(crawled_at: str) -> Column:
    """Build the WARC and HTTP headers for a page's record."""
    is_response = col("inline")
    url = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        "bytes",
        lit(_HEADER_TERMINATOR),
    )

    def build_record_id(id_column: str) -> Column:
        return concat(lit("<urn:page:"), id_column, lit(":"), "digest", lit(">"))

    fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(crawled_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(~is_response, _REVISIT_PROFILE),
        "WARC-Refers-To": when(~is_response, build_record_id("response_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_response, col("bytes")).otherwise(0),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_HEADER_TERMINATOR), http_header
    ).cast("binary")


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(_HEADER_TERMINATOR.encode()) and (
            line := stream.readline()
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"This is not a WARC header: {header[:80]!r}")
        body = stream.read(int(length_match[1]) + 4)
        if len(body) < int(length_match[1]) + 4:
            raise ValueError("A WARC file ends inside a record.")
        yield header + body

"""Read and write WARC files (ISO 28500), representing each record as two binary columns.

A record's ``head`` is its WARC header plus, if it contains an HTTP message, the HTTP header.
Its ``payload`` is the rest of its block. Concatenating the two reproduces the record exactly.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 * 1024 * 1024

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header, including its trailing blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def field(name: str, head: str = "head") -> Column:
    """Extract a field's value from a record's WARC header, or null if it is missing or empty."""
    warc_header = F.substring_index(F.col(head).cast("string"), _BLANK_LINE.decode(), 1)
    value = F.regexp_extract(
        warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to WARC's base 32, mapping every ten hex digits to eight."""
    chunks = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*chunks), _SPARK_BASE32_DIGITS, _BASE32_DIGITS)


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records as gzipped WARC files to the new directory ``path``, treating nulls as empty."""
    parts = [F.coalesce(name, F.lit(b"")) for name in ("head", "payload")]
    # The text writer passes bytes through unchanged, and its line separator terminates each record.
    records.select(F.concat(*parts).cast("string")).write.options(
        lineSep=_BLANK_LINE.decode(),
        compression="gzip",
        maxRecordsPerFile=records_per_file,
    ).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into ``head`` and ``payload`` columns.

    Each task holds a file's raw bytes in memory and decompresses them incrementally. A corrupt
    file raises an error; an empty file yields no records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _batch_records(split_records(content.as_py()))

    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(parse, "head binary, payload binary")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in the contents of one WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while head := stream.readline():
        if not head.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {head[:40]!r}")
        while not head.endswith(_BLANK_LINE) and (line := stream.readline()):
            head += line
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"a WARC record is cut short or of unknown length: {head[:200]!r}"
            )
        http_header, blank_line, body = block.partition(_BLANK_LINE)
        if blank_line and _HTTP_CONTENT_TYPE_PATTERN.search(head):
            yield head + http_header + blank_line, body
        else:
            yield head, block


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    heads, payloads, size = [], [], 0
    for head, payload in records:
        heads.append(head)
        payloads.append(payload)
        size += len(head) + len(payload)
        if size >= _BATCH_BYTES:
            yield pa.record_batch({"head": heads, "payload": payloads})
            heads, payloads, size = [], [], 0
    if heads:
        yield pa.record_batch({"head": heads, "payload": payloads})

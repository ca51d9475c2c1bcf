"""A content-addressed web archive that stores each distinct payload once, keyed by SHA-256.

An archive is a directory with two Parquet tables. ``payloads`` has the columns ``address`` and
``payload``. ``heads`` has the raw header bytes (``head``) of each WARC record, the ``address`` of
its content, and an ``inline`` flag that is true if the content is part of the record and false if
it is only referenced, as in a revisit record.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import warc
from aeromart.storage.files import join_path
from aeromart.storage.scratch import materialized, eager_shuffle_cleanup

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_HEADERS_SCHEMA = "head binary, address binary, inline boolean"
_PAYLOADS_SCHEMA = "address binary, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest ID becomes a response record and the rest
    become revisit records. Smaller payloads are always responses. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL is written as
    ``about:blank``, and whitespace in URLs is percent-encoded. A null ID sorts lowest and is
    omitted from the header. Among duplicate rows, one becomes the response. Other columns are
    ignored. Empty input produces an empty archive.
    """
    pages = pages.select("page_id", "url", _to_binary("html").alias("payload"))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    metadata = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        _address().alias("address"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    with materialized(metadata, "pages") as metadata:
        metadata = metadata.withColumn("record_id", _record_id(date))
        original = F.max(F.struct("page_id", "uri", "record_id")).alias("original")
        originals = metadata.groupBy("address").agg(original)
        with materialized(originals, "originals") as originals:
            headers = _build_page_headers(
                metadata.join(originals, "address"), date, min_revisit_bytes
            )
            _write_archive(headers, pages, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write WARC records, as returned by :func:`warc.read_warc`, to a new archive.

    Null headers and payloads become empty, duplicates are kept, and other columns are ignored.
    """
    records = records.select(
        _to_binary("head").alias("head"), _to_binary("payload").alias("payload")
    )
    headers = records.select(
        "head", _address().alias("address"), F.lit(True).alias("inline")
    )
    _write_archive(headers, records, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's raw ``head`` and ``payload``, along with its resolved ``content``.

    ``payload`` and ``content`` differ for revisit records, whose payload is empty.
    ``content_bytes`` and ``content_sha1`` are computed once per stored payload, so selecting only
    those avoids shuffling the content. The read fails if a payload is missing or no longer matches
    its stored digest.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(join_path(path, "heads"))
    payloads = _read_payloads(spark, path).select(
        "address",
        (_address() == F.col("address")).alias("intact"),
        F.col("payload").alias("content"),
        F.octet_length("payload").cast("long").alias("content_bytes"),
        F.sha1("payload").alias("content_sha1"),
    )

    def require_intact(name: str) -> Column:
        integrity_error = _raise_address_error("the payload is missing or damaged at ")
        return F.when(F.col("intact"), F.col(name)).otherwise(integrity_error)

    payload = F.when(F.col("inline"), require_intact("content")).otherwise(F.lit(b""))
    content_columns = [
        require_intact(name).alias(name)
        for name in ("content", "content_bytes", "content_sha1")
    ]
    return headers.join(payloads, "address", "left").select(
        "head", payload.alias("payload"), *content_columns
    )


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PAYLOADS_SCHEMA).parquet(join_path(path, "payloads"))


def _write_archive(headers: DataFrame, records: DataFrame, path: str) -> None:
    """Write the payloads, then the headers, so that the ``heads`` table marks a complete archive.

    Payloads are deduplicated by their bytes rather than by digest, so a duplicate address
    indicates a hash collision and raises ``ValueError``.
    """
    spark = headers.sparkSession
    payloads = (
        records.select("payload")
        .distinct()
        .select(_address().alias("address"), "payload")
    )
    with eager_shuffle_cleanup(spark):
        payloads.write.parquet(join_path(path, "payloads"), compression="zstd")
        address_counts = _read_payloads(spark, path).groupBy("address").count()
        if (
            collision := address_counts.where(F.col("count") > 1)
            .agg(F.min(F.hex("address")))
            .first()[0]
        ):
            raise ValueError(f"different payloads share the digest {collision}")
        headers.write.parquet(join_path(path, "heads"), compression="zstd")


def _build_page_headers(
    pages: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    is_revisit = (F.col("record_id") != F.col("original.record_id")) & (
        F.col("bytes") >= min_revisit_bytes
    )
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    block_bytes = F.octet_length(http_header) + F.when(is_revisit, 0).otherwise(
        F.col("bytes")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), warc.sha1_to_base32(F.col("sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        REFERS_TO_PAGE_FIELD: F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": block_bytes,
    }
    record_header = F.concat(warc.header("WARC/1.1", fields), http_header).cast(
        "binary"
    )
    return pages.select(
        record_header.alias("head"), "address", (~is_revisit).alias("inline")
    )


def _record_id(date: str) -> Column:
    """Build a name-based UUID, including the row ID so that duplicate rows get distinct values."""
    digest = F.md5(F.concat_ws(" ", F.lit(date), "page_id", "uri", "sha1", "row"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _to_binary(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _raise_address_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.hex("address")))

"""Archive web pages as WARC, deduplicating identical payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.corpus import workspace
from forgepulse.llm.warc_source import read_warc, write_warc
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per row to a WARC directory, with UTF-8 encoded ``html`` as the payload.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the smallest ``page_id`` is
    written as a response record and the rest as revisit records. Payloads are compared by SHA-256.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Null ids
    sort last, and ties are broken by URL. Exact duplicate rows are each written with the same
    record id. Empty input produces an empty directory.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias(
                "target_uri"
            ),
            F.coalesce(F.col("html").cast("string"), F.lit(""))
            .cast("binary")
            .alias("payload"),
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", _record_id())
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("is_last"), "page_id", "target_uri", "record_id"
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    with workspace(pages.sparkSession) as scratch:
        # Materialize this table so Spark knows its size and broadcasts it only if it is small.
        originals = scratch.store(
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        records = skew_aware_join(captures, originals, "content", "left").withColumns(
            {
                "record_type": F.when(is_revisit, "revisit").otherwise("response"),
                "date": F.lit(date),
                "payload_digest": F.concat(
                    F.lit("sha1:"), sha1_base32(F.col("payload"))
                ),
                "profile": F.when(is_revisit, _REVISIT_PROFILE),
                "refers_to": F.when(is_revisit, F.col("original.record_id")),
                "refers_to_uri": F.when(is_revisit, F.col("original.target_uri")),
                "content_type": F.lit("application/http; msgtype=response"),
                "http_headers": F.concat(F.lit(_HTTP_HEADERS), F.length("payload")),
                "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
            }
        )
        write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read page metadata from a WARC directory, resolving revisit records to their originals.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the stored
    payload), ``record_type``, and ``refers_to`` (the original page id, for revisit records).
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(spark, path, ["record_type", "page_id", *columns], type_filter)

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = skew_aware_join(revisits, originals, "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def sha1_base32(payload: Column) -> Column:
    """Return the base-32 SHA-1 digest used in WARC headers (8 characters per 10 hex digits)."""
    parts = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so references stay valid across task retries."""
    hex_digest = F.md5(F.concat_ws(" ", F.hex("content"), "page_id", "target_uri"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

"""Read and write web pages as WARC 1.1 archives in seekable bundles, with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    str_to_map,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.bundles import FRAME_BYTES, read_bundles, write_bundles
from ledgerloom.llm.columns import let, select_exact_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.scratch import materialize, materialized

# Constants defined by the WARC standard, and the base-32 alphabets used by ``conv`` and by RFC 4648.
VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLOCK_CONTENT_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a payload. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(concat(*chunks), CONV_DIGITS, BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder. ``captured_at`` defaults to now.

    Among rows with the same payload, the lowest ``page_id`` becomes the response record and the rest are revisits.
    Null IDs sort last, ties are broken by URL, and a duplicate row is a revisit of its first copy. Null HTML becomes
    an empty payload, and an oversized payload gets a frame large enough to hold it. A null or empty URL is written
    as ``about:blank``, and spaces, tabs and line breaks in a URL are percent-encoded. Other columns are ignored.
    Empty input produces an empty index.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = select_exact_columns(pages, "page_id", "url", "html").select(
        struct(
            isnull("page_id").alias("unnamed"),
            "page_id",
            _target_uri(col("url")).alias("url"),
        ).alias("page"),
        payload_digest(payload).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    responses = first_per_key(captures, ["digest"], ["page"]).withColumn(
        "record_id", _record_id("page", "digest")
    )

    # Revisits have no payload. Materialize a unique number per row so that even duplicates get distinct record IDs.
    with materialized(
        captures.drop("payload").withColumn("number", monotonically_increasing_id())
    ) as numbered:
        first_per_digest = numbered.groupBy("digest").agg(
            *aliased_columns(first="min(struct(page, number))", copies="count(*)")
        )
        revisits = (
            skew_join(numbered, first_per_digest.filter("copies > 1"), ["digest"])
            .filter("number <> first.number")
            .withColumn("record_id", _record_id("page", "digest", "number"))
        )
        record = _serialize_record(captured_at or datetime.now(timezone.utc))
        write_bundles(
            union_all(responses, revisits).withColumn("record", record),
            folder,
            ".warc.zst",
            frame_bytes,
        )


def read_warc(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read the records written by ``write_warc``, optionally only those whose ``record_id`` is in ``record_ids``.

    A revisit has a null ``payload`` and the ID of its response record in ``refers_to_record``.
    """
    separator = LINE_END * 2
    text = col("record").cast("string")
    fields = col("fields")
    parsed = read_bundles(spark, folder, record_ids).select(
        "record",
        str_to_map(substring_index(text, separator, 1), lit(LINE_END), lit(": ")).alias(
            "fields"
        ),
        (octet_length(substring_index(text, separator, 2)) + len(separator)).alias(
            "heads"
        ),
    )
    payload = substring(
        "record", col("heads") + 1, length("record") - col("heads") - len(separator)
    )
    return parsed.select(
        fields["WARC-Record-ID"].alias("record_id"),
        fields["WARC-Type"].alias("record_type"),
        fields[PAGE_ID_FIELD].cast("long").alias("page_id"),
        fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Date"].cast("timestamp").alias("captured_at"),
        substring_index(fields["WARC-Payload-Digest"], ":", -1).alias("stated_digest"),
        fields["WARC-Refers-To"].alias("refers_to_record"),
        when(fields["WARC-Type"] == "response", payload).alias("payload"),
    )


def build_inventory(records: DataFrame) -> DataFrame:
    """Return each record's page ID with its payload size and digest, computed from the stored bytes.

    A revisit inherits both from the response it ``refers_to``. A record is ``intact`` if its stated digest matches.
    """
    size = length("payload").cast("long")
    digest = payload_digest(col("payload"))
    record_stats = records.withColumns(
        {"payload_bytes": size, "payload_digest": digest}
    )
    record_stats = materialize(record_stats.drop("payload", "url", "captured_at"))
    responses = record_stats.filter("record_type = 'response'").selectExpr(
        "record_id AS holder",
        "page_id AS holder_page",
        "payload_bytes",
        "payload_digest",
    )
    payload_refs = record_stats.selectExpr(
        "page_id",
        "record_type",
        "stated_digest",
        "coalesce(refers_to_record, record_id) AS holder",
    )
    return skew_join(payload_refs, responses, ["holder"], "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', holder_page, NULL) AS refers_to",
        "stated_digest <=> payload_digest AS intact",
    )


def _target_uri(url: Column) -> Column:
    escaped = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        " \t\r\n",
        url,
    )
    return when(url != "", escaped).otherwise(UNKNOWN_URL)


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task generates the same record IDs."""
    name_hash = md5(to_json(struct(*columns)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize a row to WARC bytes. It is a revisit if ``first``, the first row with its payload, is not null."""
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = isnotnull("first")
    http_header = format_string(HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first.page", "digest")),
        "WARC-Refers-To-Target-URI": col("first.page.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page.page_id"),
        "Content-Type": lit(BLOCK_CONTENT_TYPE),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat(
        concat_ws(LINE_END, lit(VERSION), *header_lines), lit(LINE_END * 2), http_header
    )
    return concat(
        headers.cast("binary"),
        coalesce("payload", lit(b"")),
        lit((LINE_END * 2).encode()),
    )

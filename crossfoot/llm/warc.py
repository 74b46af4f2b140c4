"""Write pages to WARC 1.1 archives (ISO 28500) with payload deduplication, and read them back."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.expressions import let, coalesce_to_empty
from crossfoot.llm.scratch import deduplicate_by_id, store
from crossfoot.llm.warc_records import BLANK_LINE, header_field
from crossfoot.operators.joins import lookup_join

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Each task writes one uncompressed archive using Spark's text writer, which determines the file
    names. Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
    largest id is written as a ``response`` and the rest as ``revisit`` records that refer to it.

    A null ``html`` is treated as empty. A null or empty ``url`` becomes ``about:blank``, and
    whitespace in URLs is percent-encoded. Rows with a null ``page_id`` are dropped, and the rest
    are deduplicated by ``page_id``, keeping the greatest ``html``. Other columns are ignored, and
    empty input produces an empty archive.
    """
    input_pages = pages.select(
        "page_id", coalesce_to_empty("html").alias("html"), "url"
    )
    pages = deduplicate_by_id(input_pages, "page_id")
    payload_size = F.octet_length("html")
    content_hash = F.unhex(F.sha2("html", 256))
    duplicate_payloads = store(
        pages.filter(payload_size >= min_revisit_bytes)
        .groupBy(content_hash.alias("content"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    original_id = F.nullif("original", "page_id")
    is_revisit = original_id.isNotNull()

    def build_record_id(page_id: Column) -> Column:
        digest = F.md5(F.concat(F.lit(f"{path}#"), page_id.cast("string")))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_size,
    }
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(F.col("page_id")),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": _target_uri(coalesce_to_empty("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("html"))),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": build_record_id(original_id),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original_id,
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    (
        duplicate_payloads.joined_to(pages, {"content": content_hash})
        .withColumn(
            "block", F.concat(_format_header("HTTP/1.1 200 OK", http_headers), payload)
        )
        .select(F.concat(_format_header("WARC/1.1", warc_headers), "block"))
        .write.option("mapreduce.output.basename", "part-warc")
        .text(path, lineSep=BLANK_LINE)
    )


def parse_archived_pages(records: DataFrame) -> DataFrame:
    """Parse pages from ``write_archives`` output, as loaded by ``warc_records.read_records``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    and the full payload's ``payload_bytes`` and ``payload_digest``. Evaluation raises an error if a
    payload does not match the digest in its header.
    """
    header = F.col("header")
    is_response = F.col("record_type") == "response"
    http_header = F.substring_index(F.col("block").cast("string"), BLANK_LINE, 1)
    body = F.substr("block", F.octet_length("http") + len(BLANK_LINE) + 1)
    expected_digest = F.substring_index(
        header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    digest_error = F.raise_error(
        F.concat(F.lit("Damaged payload in record "), "record_id")
    )
    return (
        records.filter("record_type IN ('response', 'revisit')")
        .withColumn("http", http_header)
        .withColumn("payload", F.when(is_response, body))
        .select(
            header_field(header, "Page-ID").cast("long").alias("page_id"),
            F.col("target_uri").alias("url"),
            "record_type",
            header_field(header, "Refers-To-Page-ID").cast("long").alias("refers_to"),
            "payload",
            F.coalesce(
                F.length("payload"),
                header_field(F.col("http"), "Content-Length").cast("long"),
            ).alias("payload_bytes"),
            F.when(sha1_base32(F.col("payload")) != expected_digest, digest_error)
            .otherwise(expected_digest)
            .alias("payload_digest"),
        )
    )


def restore_pages(archived: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` from the output of ``parse_archived_pages``.

    Each revisit takes its ``html`` from the response it refers to.
    """
    responses = archived.filter("refers_to IS NULL").selectExpr(
        "page_id", "url", "string(payload) AS html"
    )
    revisits = archived.filter("refers_to IS NOT NULL").select(
        "page_id", "url", "refers_to"
    )
    resolved = lookup_join(revisits, responses.drop("url"), {"page_id": "refers_to"})
    return responses.unionByName(resolved.drop("refers_to"))


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest of a string or binary column as uppercase base32 (RFC 4648)."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        joined = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(
            joined, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
        )

    return let(F.sha1(content), hex_to_base32)


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))

"""Write pages as WARC 1.1 archives (ISO 28500) with deduplicated payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.corpus import deduplicate_by_id
from cohortflow.operators.joins import skew_aware_join
from cohortflow.session import Scratch

PAGE_URN = "urn:cohortflow:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 digits that ``conv`` emits, and the RFC 4648 base32 alphabet.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_to_base32(sha1_col: str) -> Column:
    """Convert a column of hex SHA-1 digests to base32, mapping ten hex digits to eight characters."""
    groups = (
        F.conv(F.substring(sha1_col, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, CONV_DIGITS, BASE32_DIGITS)


def _format_record(captured_at: datetime) -> Column:
    """Format a WARC record without its trailing blank lines. Null header fields are omitted."""
    is_revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    http_head = F.format_string(HTTP_HEADER_TEMPLATE, F.octet_length("html"))
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(f"<{PAGE_URN}%d>", "page_id"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(f"<{PAGE_URN}%d>", "first_id")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_head) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(header, F.lit("\r\n\r\n"), http_head, payload)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each ``(page_id, url, html)`` to a new directory, one archive per task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the others as revisits that refer to it. Only digests are
    shuffled to find these duplicates. Records are dated ``captured_at``, which defaults to now.
    Spark's built-in writer commits the files, so task retries do not produce duplicate output.

    Null html becomes an empty payload, a null URL is written as ``about:blank``, and line breaks in
    a URL are escaped. Ids are handled by :func:`deduplicate_by_id`, other columns are ignored, and
    empty input produces a directory with no records.
    """
    projected = pages.select(F.col("page_id").cast("long"), "url", "html")
    captures = (
        deduplicate_by_id(projected, "page_id", "html")
        .fillna("", "html")
        .withColumns(
            {"content_key": F.unhex(F.sha2("html", 256)), "sha1": F.sha1("html")}
        )
    )
    duplicate_payloads = (
        captures.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with Scratch() as scratch:
        records = skew_aware_join(
            captures, scratch.keep(duplicate_payloads), ["content_key"], "left"
        )
        formatted = records.select(
            _format_record(captured_at or datetime.now(timezone.utc))
        )
        formatted.write.text(path, compression="none", lineSep="\r\n\r\n")

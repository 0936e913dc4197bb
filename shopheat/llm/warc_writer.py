"""Write web pages as uncompressed WARC 1.1 archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.llm.tables import skew_aware_left_join, store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_digest(sha1_hex: str) -> Column:
    """Convert a column of hexadecimal SHA-1 digests to the base32 encoding used in WARC headers."""
    groups = (
        F.conv(F.substring(sha1_hex, 1 + 10 * group, 10), 16, 32) for group in range(4)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str) -> Column:
    record_hash = F.md5(F.concat_ws(":", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    string_values = {
        name: F.lit(value).cast("string") for name, value in fields.items()
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in string_values.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _build_records(pages: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    blocks = pages.select(
        "*",
        _format_header("HTTP/1.1 200 OK", http_fields).alias("http_header"),
        F.when(is_revisit, "").otherwise(F.col("html")).alias("body"),
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_digest("digest")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("http_header") + F.octet_length("body"),
    }
    return blocks.select(
        F.concat(_format_header("WARC/1.1", warc_fields), "http_header", "body")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new directory.

    The payload is the full UTF-8 encoded `html`, with null treated as empty. Among duplicate
    payloads of at least `min_revisit_bytes`, the lowest `page_id` is written as a `response` and
    the rest as `revisit` records that refer to it. Rows tied for that id are all responses, and
    null ids sort last. A null id or URL omits its header field, line breaks in URLs are
    percent-encoded, and other columns are ignored. Records are timestamped with `date`, which
    defaults to the current time.

    Each task writes one archive through Spark's commit protocol, so retries leave no partial files.
    Only digests are grouped; payloads are shuffled only if there are too many duplicate digests to
    broadcast.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    digest = F.sha1(html).alias("digest")
    hashed_pages = pages.select("page_id", F.col("url").cast("string"), html, digest)
    duplicate_digests = (
        hashed_pages.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("weight"))
        .filter("weight > 1")
    )
    pages_with_original = skew_aware_left_join(
        hashed_pages, store(duplicate_digests), ["digest"], ["page_id", "url"]
    )
    records = _build_records(pages_with_original, date or datetime.now(UTC))
    records.write.text(output_dir, compression="none", lineSep="\r\n\r\n")

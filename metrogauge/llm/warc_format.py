"""Native Spark expressions for building and parsing WARC records (ISO 28500)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The prefix of every record, and the terminator that follows both its header and its content block.
MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# WARC header fields to extract, keyed by output column name.
HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "declared_digest": "WARC-Payload-Digest",
}


def sha1_hex_to_base32(sha1_col: str) -> Column:
    """Convert a column of hex SHA-1 digests to Base32. Every ten hex digits map to eight Base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header from the non-null fields, including the terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def parse_records(df: DataFrame) -> DataFrame:
    """Parse each row's ``bytes`` as a WARC record, adding the ``HEADER_FIELDS`` columns and those described below.

    ``has_version`` is true if the row starts with a WARC version line. ``header_bytes`` is the length through the
    first blank line and ``block_bytes`` is the declared Content-Length; each is null if missing. ``whole`` is true if
    the row is exactly one complete record. ``payload``, ``payload_bytes`` and ``payload_digest`` are only valid in
    that case. The payload is the content block, with the HTTP header stripped if it is an HTTP message.
    """
    df = df.withColumn("header", _extract_header(F.col("bytes")))
    block_start = F.octet_length("header") + len(BLANK_LINE)
    block_length = F.length("bytes") - block_start - len(BLANK_LINE)
    df = df.withColumns(
        {
            **{
                name: _extract_header_field(field)
                for name, field in HEADER_FIELDS.items()
            },
            "has_version": F.substring("bytes", len(MAGIC) + 1, 3)
            .cast("string")
            .isin("0\r\n", "1\r\n"),
            "header_bytes": F.when(block_start <= F.length("bytes"), block_start),
            "block_bytes": _extract_header_field("Content-Length", r"\d{1,18}").cast(
                "bigint"
            ),
            "block": F.substr("bytes", block_start + 1, block_length),
        }
    )
    has_terminator = F.substring("bytes", -len(BLANK_LINE), len(BLANK_LINE)) == F.lit(
        BLANK_LINE.encode()
    )
    is_http = F.lower(_extract_header_field("Content-Type")).startswith(
        "application/http"
    )
    http_body = F.substr(
        "block", F.octet_length(_extract_header(F.col("block"))) + len(BLANK_LINE) + 1
    )
    df = df.withColumns(
        {
            "whole": F.col("has_version")
            & F.col("block_bytes").eqNullSafe(block_length)
            & has_terminator,
            "payload": F.when(is_http, http_body).otherwise(F.col("block")),
        }
    )
    df = df.withColumns(
        {"payload_bytes": F.length("payload").cast("bigint"), "sha1": F.sha1("payload")}
    )
    return df.withColumn("payload_digest", sha1_hex_to_base32("sha1")).drop(
        "header", "block", "sha1"
    )


def _extract_header(data: Column) -> Column:
    # Safe for binary payloads: the cast preserves every byte and the search is bytewise.
    return F.substring_index(data.cast("string"), BLANK_LINE, 1)


def _extract_header_field(name: str, pattern: str = r"[^\r\n]*?") -> Column:
    return F.nullif(
        F.regexp_extract(
            "header", rf"(?i)\r\n{name}:[ \t]*({pattern})[ \t]*(?:\r\n|\z)", 1
        ),
        F.lit(""),
    )

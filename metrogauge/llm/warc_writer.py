"""Write web pages as WARC archives, deduplicating identical payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.documents import join_on_key, with_row_key, text_or_empty
from metrogauge.llm.warc_format import (
    BLANK_LINE,
    HEADER_FIELDS,
    MAGIC,
    sha1_hex_to_base32,
    header,
)
from metrogauge.operators.skew import find_hot_keys_from_counts, sharded_join
from metrogauge.session import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    compression: str = "none",
) -> None:
    """Write one record per page to a new ``output_dir``, one archive per task, using Spark's commit protocol.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    a response and the rest as revisits that reference it. ``date`` is the crawl timestamp. Archives written without
    ``compression`` are splittable.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload. Null URLs become
    ``about:blank``, and tabs, line breaks and spaces in URLs are percent-encoded. Null ids sort highest. Duplicate
    rows each get a unique record id. Other columns are ignored, and empty input produces an archive with no records.
    """
    columns = (
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        text_or_empty(html_col).alias("html"),
    )
    keyed_pages = with_row_key(pages.select(*columns), "id")
    joined = join_on_key(
        keyed_pages, _find_revisits(keyed_pages, min_revisit_bytes), "left"
    )
    is_revisit = F.col("original").isNotNull()

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("row.html"),
    }
    block = F.concat(
        header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(F.col("row.html")),
    )
    blocks = joined.withColumns({"block": block, "sha1": F.sha1("row.html")})
    warc_fields = {
        HEADER_FIELDS["record_type"]: F.when(is_revisit, "revisit").otherwise(
            "response"
        ),
        HEADER_FIELDS["record_id"]: _build_record_id(F.col("key")),
        HEADER_FIELDS["date"]: F.lit(date),
        HEADER_FIELDS["target_uri"]: _escape_url(
            F.coalesce("row.url", F.lit("about:blank"))
        ),
        HEADER_FIELDS["declared_digest"]: F.concat(
            F.lit("sha1:"), sha1_hex_to_base32("sha1")
        ),
        HEADER_FIELDS["refers_to"]: F.when(
            is_revisit, _build_record_id(F.col("original"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    records = blocks.select(F.concat(header(f"{MAGIC}1", warc_fields), "block"))
    records.write.text(output_dir, compression=compression, lineSep=BLANK_LINE)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_record_id(key: Column) -> Column:
    return F.format_string(
        "<urn:page:%s:%s>",
        F.coalesce(key["id"].cast("string"), F.lit("none")),
        key["copy"],
    )


def _escape_url(url: Column) -> Column:
    for char in "\t\n\r ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _find_revisits(keyed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page to write as a revisit, along with the key of its ``original``."""
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    eligible_pages = keyed_pages.filter(F.octet_length("row.html") >= min_bytes)
    digests = materialize(
        eligible_pages.selectExpr("key", "unhex(sha2(row.html, 256)) AS digest")
    )
    groups = digests.groupBy("digest").agg(
        F.expr("max(key) AS original"), F.expr("count(*) AS n")
    )
    groups = materialize(groups.filter("n > 1"))
    duplicates = sharded_join(
        digests,
        groups,
        ["digest"],
        ["key"],
        find_hot_keys_from_counts(groups, ["digest"], "n"),
    )
    return duplicates.filter("key <> original").select("key", "original")

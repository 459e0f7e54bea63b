"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import itertools
import random

import pytest

from metrogauge.llm.warc_reader import read_warc, resolve_revisits
from metrogauge.llm.warc_writer import extract_page_id, write_warc
from metrogauge.session import temporary_settings
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"


def head(content_length):
    return (
        b"WARC/1.0\r\nwarc-type:resource \r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def record(payload):
    return head(len(payload)) + payload + b"\r\n\r\n"


def test_round_trip_preserves_pages(spark, tmp_path, tiny_tasks):
    nested_warc = record(b"inner").decode() * 2
    long_text = generate_text(1, 200_000)
    pages = [
        (1, None, None),
        (2, "u\r\nContent-Length: 1", ""),
        (3, "u", nested_warc),
        (4, "WARC/1.1", long_text),
    ]
    pages += [
        (None, "u", "é\r\n\r\n"),
        (5, "u", "twice"),
        (5, "u", "twice"),
        *((n, "u", "hot") for n in range(10, 22)),
    ]
    write_warc(documents(spark, pages, PAGES_SCHEMA), str(tmp_path / "crawl"))
    records_df = resolve_revisits(read_warc(spark, str(tmp_path / "crawl")).records)
    id_columns = {
        "page_id": extract_page_id("record_id"),
        "original": extract_page_id("refers_to"),
    }
    assert rows_of(
        records_df.withColumns(id_columns),
        "page_id",
        "record_type",
        "original",
        "target_uri",
        "string(payload)",
    ) == [
        (None, "response", None, "u", "é\r\n\r\n"),
        (1, "revisit", 2, "about:blank", ""),
        (2, "response", None, "u%0D%0AContent-Length:%201", ""),
        (3, "response", None, "u", nested_warc),
        (4, "response", None, "WARC/1.1", long_text),
        (5, "response", None, "u", "twice"),
        (5, "revisit", 5, "u", "twice"),
        *((n, "revisit", 21, "u", "hot") for n in range(10, 21)),
        (21, "response", None, "u", "hot"),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = documents(
        spark,
        [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")],
        PAGES_SCHEMA,
    )
    write_warc(
        pages_df, str(tmp_path / "crawl"), min_revisit_bytes=2, compression="gzip"
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "crawl").glob("*.gz")
    )
    assert (
        warc_bytes.count(b"WARC-Type: response\r\n"),
        warc_bytes.count(b"WARC-Type: revisit\r\n"),
    ) == (3, 1)


def test_reads_only_reachable_records_regardless_of_split_boundaries(spark, tmp_path):
    rng = random.Random(7)
    # Payloads that resemble records: an embedded archive, a header whose length points to the next real record,
    # a header whose length runs past EOF, and the magic bytes alone.
    adversarial_payloads = [
        record(b"x") * 3,
        head(0),
        head(10**12),
        b"WARC/1.",
        record(record(b"deep")),
        b"",
    ]
    payloads = [
        (
            rng.choice(adversarial_payloads)
            if n % 3 == 0
            else rng.randbytes(rng.randint(1, 400))
        )
        for n in range(60)
    ]
    records = list(map(record, payloads))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 1009}):
        archives = read_warc(spark, str(tmp_path))
    offsets = [0, *itertools.accumulate(map(len, records))]
    assert rows_of(archives.records, "offset", "payload") == sorted(
        [*zip(offsets, payloads)] * 2
    )
    assert rows_of(archives.rejected, "reason") == [("embedded",)] * 2 * b"".join(
        payloads
    ).count(b"WARC/1.")


def test_corrupt_records_are_rejected_with_reason(spark, tmp_path):
    valid_record = record(b"good")
    (tmp_path / "cut").write_bytes(valid_record + valid_record[:-3])
    (tmp_path / "gap").write_bytes(
        valid_record + head(2) + b"longer\r\n\r\n" + valid_record
    )
    (tmp_path / "pre").write_bytes(b"junk" + valid_record)
    archives = read_warc(spark, str(tmp_path), payloads=False)
    assert rows_of(
        archives.records, "right(file, 3)", "offset", "record_type", "payload_bytes"
    ) == [
        ("cut", 0, "resource", 4),
        ("gap", 0, "resource", 4),
    ]
    assert rows_of(archives.rejected, "right(file, 3)", "offset", "reason") == [
        ("cut", len(valid_record), "damaged"),
        ("gap", len(valid_record), "damaged"),
        ("gap", 2 * len(valid_record) + 2, "unreachable"),
        ("pre", 4, "unreachable"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert (
        resolve_revisits(read_warc(spark, str(tmp_path / "crawl")).records).count() == 0
    )


def test_write_raises_if_output_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path))

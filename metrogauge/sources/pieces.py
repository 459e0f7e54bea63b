"""Read landed files in record-aligned chunks with record offsets, so that large files can be read in parallel.

A task that starts mid-file does not know how many records precede its split or, for CSV, whether the split starts
inside a quoted field. Each split of a large file is therefore pre-scanned for every possible quote state, and window
functions over the scan results resolve the actual state. Only byte offsets are shuffled, and single-split files skip
the pre-scan.

Files are opened in scalar UDFs, so Spark pushes ``file_path`` filters down to the listing and pruned files are
never opened.
"""

import codecs
import io
import itertools
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metrogauge.functions.text import CSV_RECORD_TEXT
from metrogauge.operators.skew import repartition_round_robin
from metrogauge.session import register_module_by_value, split_bytes
from metrogauge.sources.landing import file_system

register_module_by_value(__name__)

_CSV_RECORD = re.compile(CSV_RECORD_TEXT.encode() + rb"(?:\r\n|\n|\r|\Z)")
_QUOTED_CELL_TAIL = re.compile(rb'(?:[^"]++|"")*+"')

_PARSE_OUTCOME_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)
_SPLIT_SCAN_TYPE = pa.struct(
    {"closes_quote": pa.bool_(), "cases": pa.list_(_PARSE_OUTCOME_TYPE)}
)


class _ParseOutcome(NamedTuple):
    # Byte offset of the first record that starts in the split, if any, and the number of records that start in it.
    start: int | None
    records: int
    ends_quoted: bool = False


class _SplitScan(NamedTuple):
    # Whether this split would close a quoted field left open by an earlier split.
    closes_quote: bool
    # Indexed by 2 * (split starts inside a quoted field) + (a later split closes a quoted field). An unclosed
    # quote is treated as a literal character.
    cases: list[_ParseOutcome]


def read_line_chunks(listing: DataFrame) -> DataFrame:
    """Read the files in a listing that has a ``file_path`` column in line-aligned chunks of about ``split_bytes``.

    Each row has ``file_path``, ``records_before`` (the number of records preceding the chunk) and binary ``content``
    without a byte order mark. Empty files produce no rows.
    """
    return _read_ranges(_compute_record_ranges(_scan_splits(listing, _scan_line_split)))


def read_csv_chunks(listing: DataFrame) -> DataFrame:
    """Like ``read_line_chunks``, but align chunks to the record boundaries used by ``split_csv_records``.

    A quoted field may span any number of lines or splits.
    """
    return _read_ranges(_compute_record_ranges(_scan_splits(listing, _scan_csv_split)))


def _scan_splits(
    listing: DataFrame, scan_fn: Callable[[int, bytes], _SplitScan]
) -> DataFrame:
    """Return one row per file ``split``, with the scan result for the lines that start in it as ``survey``."""
    split_size = split_bytes(listing.sparkSession)

    @F.arrow_udf(from_arrow_type(_SPLIT_SCAN_TYPE))
    def scan_batch(splits: pa.Array) -> pa.Array:
        scan_results, open_file = [], _make_file_opener()
        for row in splits.to_pylist():
            if row["file_bytes"] <= split_size:
                scan_results.append(_SplitScan(False, [_ParseOutcome(0, 0)] * 4))
                continue
            with open_file(row) as stream:
                scan_results.append(
                    scan_fn(
                        *_read_split_lines(
                            stream, row["split"] * split_size, split_size
                        )
                    )
                )
        return pa.array(scan_results, _SPLIT_SCAN_TYPE)

    split_index_expr = (
        f"explode(sequence(0L, (file_bytes - 1) DIV {split_size:d})) AS split"
    )
    splits = listing.where("file_bytes > 0").selectExpr(
        "file_path", "folder", "file_name", "file_bytes", split_index_expr
    )
    split_location = F.struct("folder", "file_name", "file_bytes", "split")
    return repartition_round_robin(splits, "file_path", "split").withColumn(
        "survey", scan_batch(split_location)
    )


def _compute_record_ranges(splits: DataFrame) -> DataFrame:
    """Compute ``start``, ``end`` and ``records_before`` for each split in which a record starts.

    ``end`` is null for a file's last range. Each split preserves the incoming quote state, toggles it, or resets it to
    a fixed value. The state after a split is therefore the last reset value, flipped once for each subsequent toggle.
    """
    running_window = "OVER (PARTITION BY file_path ORDER BY split)"
    closes_later_expr = "int((split < max(IF(survey.closes_quote, split, NULL)) OVER (PARTITION BY file_path)) IS TRUE)"
    reset_state_expr = "IF(unquoted.ends_quoted = quoted.ends_quoted, int(quoted.ends_quoted) + flips, NULL)"
    return (
        splits.selectExpr("*", f"{closes_later_expr} AS closes_later")
        .selectExpr(
            "*",
            "survey.cases[closes_later] AS unquoted",
            "survey.cases[2 + closes_later] AS quoted",
        )
        .selectExpr(
            "*",
            f"sum(int(unquoted.ends_quoted AND NOT quoted.ends_quoted)) {running_window} AS flips",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({reset_state_expr}, true) {running_window}, 0) + flips) % 2 = 1 AS is_open",
        )
        .selectExpr(
            "*", f"IF(lag(is_open) {running_window}, quoted, unquoted) AS actual"
        )
        .select(
            "file_path",
            "folder",
            "file_name",
            "split",
            "actual.start",
            "actual.records",
        )
        .where("start IS NOT NULL")
        .selectExpr(
            "*",
            f"lead(start) {running_window} AS `end`",
            f"sum(records) {running_window} - records AS records_before",
        )
    )


def _read_ranges(ranges: DataFrame) -> DataFrame:
    split_size = split_bytes(ranges.sparkSession)

    @F.arrow_udf("binary")
    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_file = _make_file_opener()
        for batch in batches:
            chunks, buffered_bytes = [], 0
            for row_number, row in enumerate(batch.to_pylist(), 1):
                with open_file(row) as stream:
                    chunks.append(_bytes_between(stream, row["start"], row["end"]))
                buffered_bytes += len(chunks[-1] or b"")
                if buffered_bytes >= split_size or row_number == len(batch):
                    yield pa.array(chunks, pa.binary())
                    chunks, buffered_bytes = [], 0

    content = read_batches(F.struct("folder", "file_name", "start", "end")).alias(
        "content"
    )
    return repartition_round_robin(ranges, "file_path", "split").select(
        "file_path", "records_before", content
    )


def _make_file_opener() -> Callable[[dict], io.BufferedReader]:
    """Return a function that opens the file for a listing row, caching one file system connection per folder."""
    get_file_system = cache(file_system)

    def open_file(row: dict) -> io.BufferedReader:
        filesystem, path = get_file_system(row["folder"])
        return io.BufferedReader(
            filesystem.open_input_file(f"{path}/{row['file_name']}")
        )

    return open_file


def _bytes_between(
    stream: io.BufferedReader, start: int, end: int | None
) -> bytes | None:
    stream.seek(start)
    content = stream.read() if end is None else stream.read(end - start)
    return (content if start else content.removeprefix(codecs.BOM_UTF8)) or None


def _read_split_lines(
    stream: io.BufferedReader, start: int, size: int
) -> tuple[int, bytes]:
    """Return the byte offset and content of the complete lines that start in ``[start, start + size)``."""
    if start:
        stream.seek(start - 1)
        stream.readline(size + 1)
    lines = stream.read(max(start + size - stream.tell(), 0))
    if lines and not lines.endswith(b"\n"):
        lines += stream.readline()
    lines = lines if start else lines.removeprefix(codecs.BOM_UTF8)
    return stream.tell() - len(lines), lines


def _scan_line_split(offset: int, lines: bytes) -> _SplitScan:
    return _SplitScan(
        False, [_ParseOutcome(offset if lines else None, lines.count(b"\n"))] * 4
    )


def _scan_csv_split(offset: int, lines: bytes) -> _SplitScan:
    def parse_with_context(prefix: bytes, suffix: bytes) -> _ParseOutcome:
        record_starts = [
            record.start() - len(prefix)
            for record in _CSV_RECORD.finditer(prefix + lines + suffix)
        ]
        starts_in_split = [start for start in record_starts if 0 <= start < len(lines)]
        return _ParseOutcome(
            offset + starts_in_split[0] if starts_in_split else None,
            len(starts_in_split),
            len(lines) not in record_starts,
        )

    # The prefixes and suffixes simulate the rest of the file. A quote after a space can close a field but not open one.
    quote_contexts = itertools.product((b"", b'"'), (b"", b' "'))
    return _SplitScan(
        bool(_QUOTED_CELL_TAIL.match(lines)),
        list(itertools.starmap(parse_with_context, quote_contexts)),
    )

"""Helpers for mapping CSV fields to columns using each file's own header.

Spark's CSV reader maps fields by position across files, which silently puts values in the wrong column when
headers differ. It also provides no row number, which deduplication needs in order to keep the first row.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column
from metrogauge.functions.text import EMPTY_LINES, csv_fields, split_lines
from metrogauge.sources.landing import is_listing, read_splits

RECORDS_PER_BLOCK = 2000

# Files up to this size are parsed by the task that reads them, without a shuffle.
_LARGE_FILE_BYTES = 1 << 20
_MAX_UNSHUFFLED_BLOCKS = 8

_FIRST_LINE_PATTERN = rf"\A{EMPTY_LINES}([^\n]*?)(?:\r?\n|\z)"


def _name_array(names: Iterable[str]) -> Column:
    return F.array(*[F.lit(name) for name in names])


def missing_header_columns(header: Expression, required: Iterable[str]) -> Column:
    """Return the ``required`` column names missing from ``header``, or all of them if it is null."""
    return F.array_except(_name_array(required), F.coalesce(column(header), F.array()))


def missing_csv_columns(required: Iterable[str]) -> Column:
    """Return the ``required`` column names missing from the first non-empty line of ``csv_text``."""
    return missing_header_columns(
        csv_fields(F.regexp_extract("csv_text", _FIRST_LINE_PATTERN, 1)), required
    )


def extract_header_lines(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` (the first non-empty line), given file contents or a file listing."""
    if is_listing(files):
        return read_splits(files.withColumn("file_bytes", F.lit(0))).select(
            "file_name", "header"
        )
    return files.select(
        "file_name",
        F.regexp_extract("csv_text", _FIRST_LINE_PATTERN, 1).alias("header"),
    )


def split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split the non-empty ``lines`` after each file's ``header`` into one or more blocks with a 0-based ``block_no``.

    Files in a listing are read as parallel splits. A ``csv_text`` value is read whole by one task, so blocks after
    the first ``_MAX_UNSHUFFLED_BLOCKS`` are flagged ``is_surplus`` for redistribution to other tasks.
    """
    if is_listing(files):
        splits = read_splits(files).withColumn(
            "lines", F.array_remove(split_lines("body"), "")
        )
        return splits.selectExpr(
            "file_name", "split AS block_no", "header", "lines", "false AS is_surplus"
        )
    block_size = RECORDS_PER_BLOCK
    blocks_expr = f"""inline_outer(transform(
        sequence(0L, greatest(size(lines) - 2, 0) DIV {block_size}),
        block_no -> struct(block_no, get(lines, 0), slice(lines, int(block_no) * {block_size} + 2, {block_size}))
    )) AS (block_no, header, lines)"""
    lines_df = files.select(
        "file_name", F.array_remove(split_lines("csv_text"), "").alias("lines")
    )
    return lines_df.selectExpr("file_name", blocks_expr).selectExpr(
        "*", f"block_no >= {_MAX_UNSHUFFLED_BLOCKS} AS is_surplus"
    )


def positions(header: Expression, names: Iterable[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in ``header``, or -1 if it is absent."""
    header = column(header)
    return F.transform(
        _name_array(names),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )


def build_field_exprs(
    names: Iterable[str], fields_col: str = "fields"
) -> dict[str, str]:
    """Map each name to SQL that extracts its field. Requires a ``positions`` column built from the same ``names``."""
    return {
        name: f"get({fields_col}, positions[{index}])"
        for index, name in enumerate(names)
    }


def unmapped_column_positions() -> Column:
    """Return the indices of ``header`` columns that are not in ``positions``."""
    return F.expr("array_except(sequence(0, size(header) - 1), positions)")


def split_and_distribute_blocks(
    files: DataFrame, keys: Sequence[str], split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into blocks with ``split_fn``, repartitioning large files by ``keys`` and the ``skipped`` offset.

    Parsing dominates the cost, so large files are parsed in parallel. Small files are not shuffled. If
    ``file_bytes`` is available, files are classified by size before they are opened.
    """
    file_size = F.expr(
        "file_bytes"
        if "file_bytes" in files.columns
        else "coalesce(octet_length(csv_text), 0)"
    )
    large_file_blocks = split_fn(
        files.filter(file_size > _LARGE_FILE_BYTES)
    ).repartition(*keys, "skipped")
    return split_fn(files.filter(file_size <= _LARGE_FILE_BYTES)).union(
        large_file_blocks
    )


def split_into_record_blocks(
    files: DataFrame, keys: Sequence[str], records: Column
) -> DataFrame:
    """Split each file's ``records``, excluding the header, into blocks using ``split_and_distribute_blocks``.

    Each output row contains the file's ``keys``, its parsed ``header``, a ``block`` of records and the block's
    record offset, ``skipped``.
    """
    block_size = RECORDS_PER_BLOCK
    blocks_expr = f"""inline(transform(
        sequence(0, greatest(size(records) - 2, 0), {block_size}),
        skipped -> struct(header, skipped, slice(records, skipped + 2, {block_size}) AS block)
    )) AS (header, skipped, block)"""

    def split_files(df: DataFrame) -> DataFrame:
        records_df = df.select(*keys, F.array_remove(records, "").alias("records"))
        return records_df.withColumn(
            "header", csv_fields("get(records, 0)")
        ).selectExpr(*keys, blocks_expr)

    return split_and_distribute_blocks(files, keys, split_files)


def block_rows(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``split_into_record_blocks`` output into rows with ``fields`` and a 1-based ``row_no`` per file."""
    # Splitting inside the generator prevents downstream filters from re-evaluating the split.
    records = F.posexplode(F.transform("block", csv_fields)).alias("position", "fields")
    exploded_df = blocks.select(*passthrough_cols, "skipped", records)
    return exploded_df.selectExpr(
        *passthrough_cols, "1L + skipped + position AS row_no", "fields"
    )

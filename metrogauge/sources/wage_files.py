"""Reader for quarterly wage CSVs, one per metro and quarter.

The input is either a table of ``file_name`` and ``csv_text``, or the listing of a landing folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.file_names import (
    WAGE_FILE_QUARTER,
    WAGE_FILE_YEAR,
    is_wage_file,
    metro_code,
)
from metrogauge.functions.text import csv_fields, empty_to_null, whole_number
from metrogauge.operators.skew import repartition_round_robin, lookup_join
from metrogauge.session import materialize, scratch_folder
from metrogauge.sources.headers import (
    build_field_exprs,
    extract_header_lines,
    split_into_line_blocks,
    missing_header_columns,
    positions,
)

# Key columns parsed from the file name and shared by all rows in the file.
FILE_KEY = ["cbsa_code", "year", "quarter"]

# Key columns that identify a row within a file.
SERIES_KEY = ["agglvl_code", "own_code", "industry_code"]

REQUIRED_COLUMNS = ("agglvl_code", "total_qtrly_wages")

TYPED_COLUMNS = {
    "own_code": "bigint",
    "industry_code": "string",
    "agglvl_code": "bigint",
    "disclosure_code": "string",
    "qtrly_estabs": "bigint",
    "month1_emplvl": "bigint",
    "month2_emplvl": "bigint",
    "month3_emplvl": "bigint",
    "total_qtrly_wages": "bigint",
    "avg_wkly_wage": "bigint",
}

# The publisher's codes for aggregation levels, private ownership and suppressed values.
TOTAL_LEVEL = 40
OWNERSHIP_LEVEL = 41
SECTOR_LEVEL = 44
INDUSTRY_LEVEL = 48
PRIVATE_OWNERSHIP = 5
IS_SUPPRESSED = "(disclosure_code <=> 'N')"


@dataclass(frozen=True)
class WageReadResult:
    """Parsed rows and file-level problems from a single pass over the files with valid names."""

    # ``FILE_KEY``, ``row_no`` and ``TYPED_COLUMNS``, which are null for missing, empty or malformed values. The map
    # ``other_columns`` holds each extra header's value, or null if empty. Duplicate headers use the leftmost column.
    rows: DataFrame
    # ``file_name`` and ``problem`` for files that produce no rows: empty, missing_columns or header_only.
    problems: DataFrame


def _with_file_key(files_df: DataFrame) -> DataFrame:
    key = {
        "cbsa_code": metro_code("area_id"),
        "year": F.expr(WAGE_FILE_YEAR),
        "quarter": F.expr(WAGE_FILE_QUARTER),
    }
    return files_df.selectExpr(
        "*", "substring_index(file_name, '_', 1) AS area_id"
    ).withColumns(key)


def wage_manifest(files_df: DataFrame) -> DataFrame:
    """List the files whose names encode an area, year and quarter, without reading their contents."""
    return _with_file_key(files_df.filter(is_wage_file())).select(
        "file_name", "area_id", *FILE_KEY
    )


def read_wage_files(
    files_df: DataFrame, staging_path: str | None = None, keep_others: bool = True
) -> WageReadResult:
    """Parse files with valid names in one pass into the new folder ``staging_path`` (a scratch folder by default).

    Files are split into blocks of lines so that large ones can be parsed in parallel. Each block emits its rows and
    metadata. File validation and row offsets use only that metadata, so the raw text is never re-read or cached.
    If ``keep_others`` is false, ``other_columns`` is omitted.
    """
    spark = files_df.sparkSession
    staging_path = staging_path or scratch_folder(spark, "wage-rows")
    value_cols = [*TYPED_COLUMNS, *(["other_columns"] if keep_others else [])]
    parsed_df = _parse_blocks(
        split_into_line_blocks(files_df.filter(is_wage_file())), value_cols
    )
    parsed_df.write.parquet(staging_path)
    staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
    has_later_blocks = not staged_df.filter("block_no > 0").isEmpty()
    if (
        has_later_blocks
        and not (deferred_df := staged_df.filter("put_off IS NOT NULL")).isEmpty()
    ):
        blocks_df = deferred_df.selectExpr(
            "file_name", "block_no", "put_off.*", "false AS is_surplus"
        )
        _parse_blocks(
            repartition_round_robin(blocks_df, "file_name", "block_no"), value_cols
        ).write.parquet(staging_path, "append")
        staged_df = (
            spark.read.schema(parsed_df.schema)
            .parquet(staging_path)
            .filter("put_off.header IS NULL")
        )

    metadata_df = staged_df.filter("position <= 1")
    problem = F.expr(
        "coalesce(max(problem), IF(sum(block_rows) = 0, 'header_only', NULL)) AS problem"
    )
    problems_df = (
        metadata_df.groupBy("file_name").agg(problem).filter("problem IS NOT NULL")
    )

    rows_df = staged_df.filter("position > 0")
    result_df = rows_df.filter("block_no = 0").withColumn("rows_before", F.expr("0L"))
    if has_later_blocks:
        offset_expr = "sum(block_rows) OVER (PARTITION BY file_name ORDER BY block_no) - block_rows AS rows_before"
        offsets_df = materialize(
            metadata_df.selectExpr("file_name", "block_no", offset_expr).filter(
                "block_no > 0"
            )
        )
        later_rows_df = lookup_join(
            rows_df.filter("block_no > 0"),
            offsets_df,
            ["file_name", "block_no"],
            ["position"],
        )
        result_df = result_df.unionByName(later_rows_df)
    return WageReadResult(
        result_df.selectExpr(
            *FILE_KEY, "rows_before + position AS row_no", *value_cols
        ),
        problems_df,
    )


def _parse_blocks(blocks_df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Parse the output of ``split_into_line_blocks`` into rows.

    Each row has ``value_cols``, its 1-based ``position`` within the block, and the block's metadata. A block with no
    rows emits only its metadata, at position 0. So does an ``is_surplus`` block, whose lines are stored in ``put_off``
    for deferred parsing.
    """
    has_missing_columns = F.size(missing_header_columns("titles", REQUIRED_COLUMNS)) > 0
    validated_df = _with_file_key(blocks_df).withColumn("titles", csv_fields("header"))
    validated_df = validated_df.withColumns(
        {
            "problem": F.when(F.isnull("header"), "empty").when(
                has_missing_columns, "missing_columns"
            ),
            "positions": positions("titles", TYPED_COLUMNS),
            "others": F.array_except("titles", F.lit(["", *TYPED_COLUMNS])),
            "put_off": F.expr("IF(is_surplus, struct(header, lines), NULL)"),
        }
    ).selectExpr(
        "*",
        "transform(others, title -> int(array_position(titles, title)) - 1) AS other_positions",
        "IF(problem IS NULL AND NOT is_surplus, lines, array()) AS due",
    )
    meta_cols = "file_name", "block_no", "problem", "put_off"
    layout_cols = "positions", "others", "other_positions"
    # Split inside the generator so the split is not re-evaluated for every column.
    records = F.posexplode_outer(F.transform("due", csv_fields)).alias(
        "position", "fields"
    )
    df = validated_df.select(
        *meta_cols, *FILE_KEY, *layout_cols, F.size("due").alias("block_rows"), "due"
    ).select("*", records)
    parsers = {"bigint": whole_number, "string": empty_to_null}
    typed_cols = {
        name: parsers[TYPED_COLUMNS[name]](field)
        for name, field in build_field_exprs(TYPED_COLUMNS).items()
    }
    other_cols = F.expr(
        "map_from_arrays(others, transform(other_positions, i -> nullif(get(fields, i), '')))"
    )
    df = df.withColumns(
        {
            **typed_cols,
            "other_columns": other_cols,
            "position": F.expr("coalesce(position + 1, 0)"),
        }
    )
    return df.select(*meta_cols, "block_rows", *FILE_KEY, "position", *value_cols)


def find_missing_wage_columns(files_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``missing_column`` for each required column missing from a file with a valid name."""
    missing = F.explode(
        missing_header_columns(csv_fields("header"), REQUIRED_COLUMNS)
    ).alias("missing_column")
    return extract_header_lines(files_df.filter(is_wage_file())).select(
        "file_name", missing
    )


def find_misnamed_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``problem`` for files with invalid names, which ``wage_manifest`` excludes."""
    return files_df.filter(~is_wage_file()).selectExpr(
        "file_name", "'bad_name' AS problem"
    )

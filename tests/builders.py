"""Builders for small test inputs. All names and values in the tests are synthetic unless a comment says otherwise."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metrogauge.sources.dataset import PERIOD_NAMES, SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 1, 1)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame for a dataset table, with the same columns that ``Dataset`` returns."""
    return make_df(spark, SCHEMAS[name], rows).withColumnsRenamed(PERIOD_NAMES)


def metros(spark: SparkSession, *codes: int) -> DataFrame:
    return table(spark, "metros", [(code, f"Town {code}", "TX") for code in codes])


def wage_row(
    code,
    year,
    quarter,
    wages,
    row_no=1,
    level=40,
    industry="10",
    disclosure=None,
    estabs=1,
    at=DEFAULT_TIMESTAMP,
):
    own_code = 0 if level == 40 else 5
    return (
        code,
        year,
        quarter,
        row_no,
        own_code,
        industry,
        level,
        disclosure,
        estabs,
        1,
        1,
        1,
        wages,
        1,
        at,
    )


def permit_row(code, year, month, units, row_no=None, name=None, at=DEFAULT_TIMESTAMP):
    return (
        year,
        month,
        code if row_no is None else row_no,
        999,
        code,
        name,
        units,
        *[None] * 6,
        at,
    )


def staged_row(stage_id, code, year, month, units, batch_no=1, at=DEFAULT_TIMESTAMP):
    return stage_id, batch_no, at, None, code, year, (month + 2) // 3, month, units


def monthly_series(
    spark: SparkSession, series: dict[int, list], first_year: int = 2014
) -> DataFrame:
    """Build a monthly permits DataFrame from a list of totals for each metro code."""
    rows = [
        (
            code,
            first_year + offset // 12,
            offset % 12 + 1,
            None if units is None else int(units),
        )
        for code, totals in series.items()
        for offset, units in enumerate(totals)
    ]
    return make_df(
        spark, "code bigint, year bigint, month bigint, total_permits bigint", rows
    )


def wage_csv(*totals: int) -> str:
    return "agglvl_code,total_qtrly_wages\n" + "".join(
        f"40,{total}\n" for total in totals
    )


def wage_files(spark: SparkSession, contents: dict[str, str]) -> DataFrame:
    return table(
        spark,
        "wage_files",
        [(name, DEFAULT_TIMESTAMP, text) for name, text in contents.items()],
    )


def report_text(totals: dict[int, object]) -> str:
    records = [
        f"999 {code} Cañada, NM".ljust(49) + f"{units} 0 0 0 0 0 100"
        for code, units in totals.items()
    ]
    return "\n".join(["banner"] * 11 + records + ["* footnote", ""])


def sheet_text(totals: dict[int, object]) -> str:
    return "Title,,\n,,\nCBSA,Name,Total\n" + "".join(
        f'{code}.0,"Town, TX",{n}\n' for code, n in totals.items()
    )


def write_files(folder: Path, contents: dict[str, str], encoding: str = "utf-8") -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode(encoding))
    return str(folder)

"""Test helpers for comparing results with each other and with DuckDB, and for injecting job failures."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame

from metrogauge.sources.filesystem import Folder
from metrogauge.sources.table import Table

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@contextmanager
def crash_at(table: Table, after_commit: bool = False) -> Iterator[None]:
    """Crash any job that modifies ``table`` once its data files are written, just before or just after the commit."""
    original_create_text = Folder.create_text

    def commit_or_crash(folder: Folder, name: str, text: str) -> None:
        is_target_table = folder.path.endswith(table.path)
        if after_commit or not is_target_table:
            original_create_text(folder, name, text)
        if is_target_table:
            raise InterruptedError

    with patch.object(Folder, "create_text", commit_or_crash):
        yield


def find_orphaned_partitions(table: Table) -> list[str]:
    """Return the partition of each data directory not referenced by the current snapshot. Local filesystem only."""
    root = Path(table.path)
    written_dirs = {
        str(path.parent.relative_to(root)) for path in root.rglob("*.parquet")
    }
    return sorted(
        directory.partition("/")[2]
        for directory in written_dirs - set(table.snapshot().folders)
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key from exact values and null positions so that float rounding cannot affect row order."""
    exact_values = [
        value for value in row if not isinstance(value, float | list | None)
    ]
    return repr(exact_values), repr([value is None for value in row])


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def rows_of(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the rows as tuples, optionally selecting ``exprs``, sorted by all columns with nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [_null_safe_sort_key(value) for value in row],
    )


def _null_safe_sort_key(value: object) -> tuple:
    return value is not None, repr(value) if isinstance(value, list) else value


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        assert_same_rows(df.collect(), relation.fetchall())

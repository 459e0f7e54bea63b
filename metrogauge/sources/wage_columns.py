"""Typed lake columns for whatever headers the wage files have, and a catalogue of what each column holds.

A further header such as ``size_code`` becomes the Parquet column ``src_size_code``, so queries can prune it and push
filters to it. The prefix keeps a header like ``year`` apart from the year of the file's name, and the exact header is
kept in the column's metadata.

A load types a header by all its fields. Stored rows are never rewritten for that: if a later load needs a wider type,
the header gets a second column, and ``with_widest_types`` reads the two as one.
"""

import itertools
import re
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from metrogauge.functions.columns import columns
from metrogauge.functions.text import decimal_number, whole_number
from metrogauge.sources.wage_files import TYPED_COLUMNS


class Kind(IntEnum):
    """What the fields under a header are. Each kind takes in those before it."""

    BLANK = 0
    WHOLE = 1
    DECIMAL = 2
    TEXT = 3


_TYPES = {
    Kind.BLANK: StringType(),
    Kind.WHOLE: LongType(),
    Kind.DECIMAL: DoubleType(),
    Kind.TEXT: StringType(),
}


def header_kinds(rows: DataFrame) -> dict[str, Kind]:
    """The narrowest kind of each header in the ``other_columns`` of wage rows. This reads them once."""
    field = F.col("field")
    kind = (
        F.when(field.isNull(), Kind.BLANK.value)
        .when(whole_number(field).isNotNull(), Kind.WHOLE.value)
        .when(decimal_number(field).isNotNull(), Kind.DECIMAL.value)
        .otherwise(Kind.TEXT.value)
    )
    widest = (
        rows.selectExpr("explode(other_columns) AS (header, field)")
        .groupBy("header")
        .agg(F.max(kind))
    )
    return {header: Kind(own) for header, own in sorted(widest.collect())}


def with_typed_columns(
    rows: DataFrame, stored: StructType
) -> tuple[DataFrame, list[StructField]]:
    """Wage rows with a column for each of their ``other_columns``, and those columns' fields.

    A header uses the widest column that it has in the ``stored`` schema, unless its fields need a wider one.
    """
    known = _fields_by_header(stored)
    names = set(stored.names)
    fields = []
    for header, kind in header_kinds(rows).items():
        if header in known and _kind(known[header][0]) >= kind:
            fields.append(known[header][0])
            continue
        stem = "_".join(["src", *re.findall("[a-z0-9]+", header.lower())])
        name = next(
            own
            for n in itertools.count(1)
            if (own := f"{stem}_{n}" if n > 1 else stem) not in names
        )
        names.add(name)
        fields.append(
            StructField(
                name, _TYPES[kind], metadata={"header": header, "kind": kind.name}
            )
        )
    return (
        rows.withColumns({field.name: _parsed(field) for field in fields}).drop(
            "other_columns"
        ),
        fields,
    )


def with_widest_types(lake_rows: DataFrame) -> DataFrame:
    """The lake with one column per header, under its first name. Numbers that become text get their plain spelling."""
    for widest, *narrower in _fields_by_header(lake_rows.schema).values():
        if narrower:
            filled = [
                F.col(field.name).cast(widest.dataType)
                for field in (widest, *narrower)
                if _kind(field)
            ]
            merged = F.coalesce(*filled).alias(
                narrower[-1].name, metadata=widest.metadata
            )
            lake_rows = lake_rows.select(
                *lake_rows.drop(widest.name, *(f.name for f in narrower)).columns,
                merged,
            )
    return lake_rows


def column_catalogue(lake_rows: DataFrame) -> DataFrame:
    """For each header (``column_name``) and ``year`` of the lake, its ``data_type`` and what it holds.

    That is its ``filled_rows`` and ``distinct_values``, and ``min_number`` and ``max_number`` or ``min_text`` and
    ``max_text``. The lake is read once, and each task counts its own values before the shuffle.
    """
    rows = with_widest_types(lake_rows)
    fields = [
        field
        for field in rows.schema
        if field.name in TYPED_COLUMNS or "header" in field.metadata
    ]
    types = [field.dataType.simpleString() for field in fields]
    slots = {"bigint": "whole", "double": "fraction", "string": "text"}

    def cell(number: int) -> str:
        own = {types[number]: fields[number].name}
        values = [
            f"CAST({own.get(kind, 'NULL')} AS {kind}) AS {slot}"
            for kind, slot in slots.items()
        ]
        return f"struct({number} AS number, {', '.join(values)})"

    cells = rows.selectExpr(
        "year", f"inline(array({', '.join(map(cell, range(len(fields))))}))"
    )
    is_filled = " OR ".join(f"{slot} IS NOT NULL" for slot in slots.values())
    values = (
        cells.groupBy(*cells.columns).count().withColumn("is_filled", F.expr(is_filled))
    )
    figures = columns(
        "sum(IF(is_filled, count, 0)) AS filled_rows",
        "count_if(is_filled) AS distinct_values",
        "min(coalesce(double(whole), fraction)) AS min_number",
        "max(coalesce(double(whole), fraction)) AS max_number",
        "min(text) AS min_text",
        "max(text) AS max_text",
    )
    catalogue = values.groupBy("number", "year").agg(*figures)
    headers = F.lit([field.metadata.get("header", field.name) for field in fields])
    described = (
        F.get(headers, "number").alias("column_name"),
        "year",
        F.get(F.lit(types), "number").alias("data_type"),
    )
    return catalogue.select(*described, *catalogue.columns[2:])


def _kind(field: StructField) -> Kind:
    return Kind[field.metadata["kind"]]


def _fields_by_header(schema: StructType) -> dict[str, list[StructField]]:
    """The columns of each further header, the widest first."""
    fields: dict[str, list[StructField]] = {}
    for field in reversed(schema.fields):
        if "header" in field.metadata:
            fields.setdefault(field.metadata["header"], []).append(field)
    return fields


def _parsed(field: StructField) -> Column:
    text = F.try_element_at("other_columns", F.lit(field.metadata["header"]))
    return {Kind.WHOLE: whole_number(text), Kind.DECIMAL: decimal_number(text)}.get(
        _kind(field), text
    )

"""Parquet tables with atomic commits.

Overwriting Parquet in place leaves a partial table if the job fails. Instead, each write puts the affected partitions
in new folders (copy-on-write), then commits a small snapshot file listing the folders that make up the table::

    annual_metrics/_snapshots/0000000002.json
    annual_metrics/write=w5f0c.../year=2014/bucket=3/

Readers use the latest snapshot, so they never see uncommitted data, and an existing DataFrame is unaffected by later
writes. Old files are never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from metrogauge.operators.checks import require_columns
from metrogauge.operators.skew import (
    anti_join_by_bitmask,
    repartition_balanced,
    fits_broadcast,
    estimate_row_bytes,
    salted_join,
)
from metrogauge.session import materialize, create_empty_df, table_buckets
from metrogauge.sources.filesystem import Folder

# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Large enough for codes and labels. High-cardinality numeric columns exceed it early and fall back to plain encoding,
# which avoids a dictionary lookup per value.
_DICTIONARY_BYTES = 16 << 10


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table. Version 0 means the table has never been written."""

    version: int
    schema: StructType
    buckets: int
    folders: Sequence[str]
    # True if the keys are known to be unique.
    unique_keys: bool = False

    def split(self, partitions: Collection[str]) -> tuple["Snapshot", "Snapshot"]:
        """Split the snapshot into the folders in ``partitions`` (e.g. ``year=2014/bucket=3``) and the rest."""
        matched = [
            folder for folder in self.folders if folder.partition("/")[2] in partitions
        ]
        return replace(self, folders=matched), replace(
            self, folders=sorted({*self.folders} - {*matched})
        )

    def with_fields(self, fields: Sequence[StructField]) -> "Snapshot":
        return replace(
            self,
            schema=StructType(
                [*self.schema, *(f for f in fields if f.name not in self.schema.names)]
            ),
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path`` with a declared schema.

    ``keys`` determine which existing rows a new row replaces. They include the integer ``partition_by`` columns, and
    the first non-partition key is hashed into ``table_buckets`` buckets per partition. An update reads and rewrites
    only the buckets that contain its keys. Files are sorted by ``keys`` and then ``sort_by``.

    New rows must have every column in ``schema``. Columns added later through ``new_fields`` default to null in rows
    that lack them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not set(self.partition_by) < set(self.keys):
            raise ValueError(
                f"The keys {self.keys} must be the partition columns {self.partition_by} and more."
            )

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _folder_columns(self) -> list[str]:
        return [*self.partition_by, "bucket"]

    @property
    def _bucket_key(self) -> str:
        return next(name for name in self.keys if name not in self.partition_by)

    @property
    def _stored_order(self) -> list[str]:
        return list(dict.fromkeys([*self._folder_columns, *self.keys, *self.sort_by]))

    def snapshot(self) -> Snapshot:
        name = self._root.last_name("_snapshots/*.json")
        if name is None:
            return Snapshot(0, self._declared, table_buckets(self.spark), [])
        metadata = json.loads(self._root.read_text(name))
        return Snapshot(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def is_empty(self) -> bool:
        """Return whether the table is empty, without running a Spark job."""
        return not self.snapshot().folders

    def read(self, **partitions: Iterable[int]) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame with the table's schema if there is none.

        Unlike a filter, ``read(year=[2014])`` prunes other partitions before Spark lists their files.
        """
        current = self.snapshot()
        for name, values in partitions.items():
            specs = {f"{name}={value}" for value in values}
            current = replace(
                current,
                folders=[
                    folder for folder in current.folders if specs & {*folder.split("/")}
                ],
            )
        return self._scan(current)

    def create_if_absent(self) -> None:
        if (current := self.snapshot()).version == 0:
            self._commit(current, [])

    def overwrite(self, df: DataFrame) -> None:
        truncated = replace(self.snapshot(), folders=[])
        self._commit(truncated, self._write(truncated, self._typed(truncated, df)))

    def append(
        self,
        df: DataFrame,
        new_fields: Sequence[StructField] = (),
        rebalance: bool = True,
    ) -> Snapshot:
        """Append ``df`` and return a snapshot of only the new rows.

        Disable ``rebalance`` if ``df`` is already partitioned for writing.
        """
        current = self.snapshot().with_fields(new_fields)
        if new_folders := self._write(current, self._typed(current, df), rebalance):
            self._commit(current, new_folders)
        return replace(current, folders=new_folders)

    def append_distinct(self, df: DataFrame) -> Snapshot:
        """Deduplicate ``df`` and append it. A single shuffle handles both deduplication and file sizing."""
        bucketed_df = df.withColumn("bucket", F.expr(self._bucket(self.snapshot())))
        repartitioned_df = repartition_balanced(
            bucketed_df, self._folder_columns, [*self.keys, *self.sort_by]
        )
        return self.append(repartitioned_df.distinct(), rebalance=False)

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column and range-partition ``df`` by the table's sort order."""
        bucketed_df = df.withColumn("bucket", F.expr(self._bucket(self.snapshot())))
        return bucketed_df.repartitionByRange(*self._stored_order)

    def replace_keys(
        self,
        df: DataFrame,
        new_fields: Sequence[StructField] = (),
        also_remove: DataFrame | None = None,
    ) -> DataFrame:
        """Delete existing rows whose key is in ``df`` or ``also_remove``, then insert and return all rows of ``df``."""
        current = self.snapshot().with_fields(new_fields)
        if not current.folders:
            return self._scan(self.append(df, new_fields))
        new_df = materialize(self._typed(current, df))
        keys_df = new_df.select(*self.keys)
        if also_remove is not None:
            keys_df = keys_df.union(also_remove.select(*self.keys))
        distinct_keys_df = keys_df.distinct()

        # When duplicate keys are rare, counting without deduplicating is accurate enough and avoids a shuffle.
        expect_duplicates = self.sort_by or also_remove is not None
        partitions, is_broadcastable = self._partitions_of(
            current, distinct_keys_df if expect_duplicates else keys_df
        )
        affected, unaffected = current.split(partitions)
        existing_df = self._scan(affected)
        if is_broadcastable:
            retained_df = existing_df.join(
                F.broadcast(distinct_keys_df), list(self.keys), "left_anti"
            )
        elif (
            retained_df := anti_join_by_bitmask(existing_df, keys_df, self._bucket_key)
        ) is None:
            retained_df = salted_join(
                existing_df,
                distinct_keys_df,
                self.keys,
                self.sort_by or ["*"],
                "left_anti",
            )
        new_folders = (
            self._write(current, retained_df.unionByName(new_df)) if partitions else []
        )
        if new_folders or affected.folders:
            self._commit(unaffected, new_folders)
        return new_df

    def remove_keys(self, keys_df: DataFrame) -> None:
        if not self.is_empty():
            self.replace_keys(
                create_empty_df(self.spark, self._declared), also_remove=keys_df
            )

    def upsert(self, df: DataFrame, sequence: str | None = None) -> None:
        """Upsert ``df``, leaving one row per key. Columns are matched by name, and missing ones are filled with null.

        New rows take precedence over existing ones. New rows are deduplicated by the highest value in the
        ``sequence`` column, which is not stored, and existing rows by the highest ``sort_by``. Remaining ties are
        resolved by keeping the row that sorts last. Schema and data changes are committed atomically.
        """
        require_columns(df, self.keys, "rows to upsert")
        previous = self.snapshot()
        current = previous.with_fields(
            [StructField(f.name, f.dataType) for f in df.schema if f.name != sequence]
        )
        sequence_cols = [sequence] if sequence else []
        new_df = df.selectExpr(
            *_build_cast_exprs(current.schema, df), *sequence_cols, "true AS _is_new"
        )

        affected = current
        unaffected = replace(current, folders=[])
        if current.unique_keys:
            new_df = materialize(new_df)
            affected, unaffected = current.split(
                self._partitions_of(current, new_df.select(*self.keys))[0]
            )
        union_df = new_df.unionByName(self._scan(affected), allowMissingColumns=True)
        ordering = dict.fromkeys(
            [
                "_is_new",
                *sequence_cols,
                *self.sort_by,
                *union_df.drop(*self.keys).columns,
            ]
        )
        latest_df = (
            union_df.groupBy(*self.keys)
            .agg(F.max(F.struct(*ordering)).alias("_last"))
            .select(*self.keys, "_last.*")
        )
        new_folders = self._write(current, latest_df)
        if new_folders or current.schema != previous.schema:
            self._commit(unaffected, new_folders, unique_keys=True)

    def _typed(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        require_columns(df, self._declared.names, f"rows for {self.path}")
        return df.selectExpr(*_build_cast_exprs(snapshot.schema, df))

    def _bucket(self, snapshot: Snapshot) -> str:
        return f"pmod(xxhash64(`{self._bucket_key}`), {snapshot.buckets:d})"

    def _partitions_of(
        self, snapshot: Snapshot, keys_df: DataFrame
    ) -> tuple[set[str], bool]:
        """Return the partitions that ``keys_df`` maps to, and whether it is small enough to broadcast.

        Collects one row per partition, which is bounded by the number of calendar periods and buckets.
        """
        grouped = keys_df.groupBy(
            *self.partition_by, F.expr(f"{self._bucket(snapshot)} AS bucket")
        )
        stats_df = grouped.agg(
            F.count("*").alias("_rows"),
            F.sum(estimate_row_bytes(keys_df)).alias("_bytes"),
        )
        exprs = [
            f"'{name}=' || coalesce(string(`{name}`), '{_NULL_PARTITION_VALUE}')"
            for name in self._folder_columns
        ]
        stats = stats_df.select(
            F.concat_ws("/", *map(F.expr, exprs)), "_rows", "_bytes"
        ).collect()
        partitions, row_counts, byte_counts = zip(*stats) if stats else ((), (), ())
        return set(partitions), fits_broadcast(
            self.spark, sum(row_counts), sum(byte_counts)
        )

    def _write(
        self, snapshot: Snapshot, df: DataFrame, rebalance: bool = True
    ) -> list[str]:
        """Write ``df``, already cast to the table schema, to new uncommitted folders and return their paths."""
        output_df = df.selectExpr(
            *[f"`{name}`" for name in snapshot.schema.names],
            f"{self._bucket(snapshot)} AS bucket",
        )
        # Prevent constant folding: if a partition column is constant, Spark replaces the sort below with its own.
        output_df = output_df.withColumns(
            {
                name: F.expr(f"IF(bucket < 0, NULL, `{name}`)")
                for name in self.partition_by
            }
        )
        if rebalance:
            # Coalesce small partitions and split large ones to produce evenly sized files.
            output_df = output_df.hint("rebalance", *self._folder_columns)
        sorted_df = output_df.sortWithinPartitions(*self._stored_order)
        # The "w" prefix stops partition type inference from parsing an ID such as 123e4567 as a number.
        write_folder = f"write=w{uuid.uuid4().hex}"
        writer = sorted_df.write.option(
            "parquet.dictionary.page.size", _DICTIONARY_BYTES
        )
        writer.partitionBy(*self._folder_columns).parquet(
            f"{self._root.path}/{write_folder}"
        )
        return self._root.names(
            "/".join([write_folder, *(f"{name}=*" for name in self._folder_columns)])
        )

    def _scan(self, snapshot: Snapshot) -> DataFrame:
        if not snapshot.folders:
            return create_empty_df(self.spark, snapshot.schema)
        reader = self.spark.read.schema(snapshot.schema).option(
            "basePath", self._root.path
        )
        df = reader.parquet(
            *[f"{self._root.path}/{folder}" for folder in snapshot.folders]
        )
        return df.selectExpr(*[f"`{name}`" for name in snapshot.schema.names])

    def _commit(
        self, base: Snapshot, new_folders: Sequence[str], unique_keys: bool = False
    ) -> None:
        snapshot = replace(
            base,
            version=base.version + 1,
            folders=[*base.folders, *new_folders],
            unique_keys=unique_keys,
        )
        metadata = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        self._root.create_text(
            f"_snapshots/{snapshot.version:010d}.json", json.dumps(metadata)
        )


def _build_cast_exprs(schema: StructType, df: DataFrame) -> list[str]:
    """Build SQL expressions that cast ``df`` to ``schema`` by column name, filling missing columns with null."""
    quoted = {name: f"`{name}`" for name in df.columns}
    return [
        f"CAST({quoted.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]

"""Distributed listing, existence checks and reads for landing folders.

Spark's built-in file sources hold every path in a single process, skip empty files, and cannot take file names from
another DataFrame. This module represents a folder as a *listing* DataFrame that can be filtered and joined before any
file is opened. Tasks access files through PyArrow, either on a shared mount or on HDFS, S3 or GCS.
"""

import io
import itertools
import os
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrogauge.operators.checks import DataError
from metrogauge.operators.skew import repartition_round_robin
from metrogauge.session import register_module_by_value, split_bytes
from metrogauge.sources.filesystem import Folder

register_module_by_value(__name__)

# ``file_name`` is relative to ``folder``, and ``modified`` is the modification time in nanoseconds.
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "folder": pa.string(),
        "file_bytes": pa.int64(),
        "modified": pa.int64(),
    }
)
_SPLITS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "split": pa.int64(),
        "header": pa.binary(),
        "body": pa.binary(),
    }
)

_LISTING_BATCH_SIZE = 4096
# A four-character prefix distinguishes C4266_2019_1.csv from the files of most other areas.
_PREFIX_BYTES = 4
_MAX_LISTING_TASKS = 64
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def is_listing(files: DataFrame) -> bool:
    """Return whether ``files`` is a listing of file metadata rather than file contents."""
    return set(_LISTING_SCHEMA.names) <= set(files.columns)


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List all files in ``folder``, including empty files. Include subfolders if ``recursive`` is set.

    Entries are hash-partitioned across tasks by name prefix. Each task fetches the file sizes and traverses the
    subfolders in its partition.
    """
    root = _resolve_existing_folder(spark, folder)
    num_tasks = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = file_system(root)
        for task_id in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            entries = _entries(filesystem, path, task_id, num_tasks)
            if recursive:
                entries = itertools.chain.from_iterable(
                    _list_entry_recursively(filesystem, entry) for entry in entries
                )
            yield from _to_listing_batches(root, path, entries)

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def probe_files(requested_files: DataFrame, folder: str) -> DataFrame:
    """Return a listing of the requested ``file_name`` values that exist in ``folder``, without listing the folder."""
    spark = requested_files.sparkSession
    root = _resolve_existing_folder(spark, folder)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = file_system(root)
        for batch in batches:
            yield from _to_listing_batches(
                root,
                path,
                filesystem.get_file_info(
                    [f"{path}/{name}" for name in batch[0].to_pylist()]
                ),
            )

    file_names = (
        requested_files.select("file_name")
        .repartition(spark.sparkContext.defaultParallelism, "file_name")
        .distinct()
    )
    return file_names.mapInArrow(probe_partition, from_arrow_schema(_LISTING_SCHEMA))


def read_splits(listing: DataFrame) -> DataFrame:
    """Read the text files in a listing in parallel, in splits of about ``split_bytes``.

    Each row has ``file_name``, the ``split`` index, ``header`` (the file's first non-empty line, or null if there is
    none) and ``body`` (the lines after the header that start in the split's byte range). Lines end in LF or CRLF.
    Every file has a split 0. A byte order mark is dropped, and invalid UTF-8 is replaced instead of raising an error.
    """
    split_size = split_bytes(listing.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {}
        buffered_rows = []
        buffered_bytes = 0
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            if row["folder"] not in filesystem_cache:
                filesystem_cache[row["folder"]] = file_system(row["folder"])
            filesystem, path = filesystem_cache[row["folder"]]
            with io.BufferedReader(
                filesystem.open_input_file(f"{path}/{row['file_name']}")
            ) as stream:
                header, body = _header_and_lines(
                    stream, row["split"] * split_size, (row["split"] + 1) * split_size
                )
            buffered_rows.append({**row, "header": header, "body": body})
            buffered_bytes += len(body)
            if (
                buffered_bytes >= split_size
                or len(buffered_rows) >= _LISTING_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_pylist(buffered_rows, _SPLITS_SCHEMA)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _SPLITS_SCHEMA)

    splits = listing.selectExpr(
        "file_name",
        "folder",
        f"explode(sequence(0L, file_bytes DIV {split_size:d})) AS split",
    )
    decoded_columns = {
        name: F.expr(f"make_valid_utf8(string({name}))") for name in ("header", "body")
    }
    return (
        repartition_round_robin(splits, "file_name", "split")
        .mapInArrow(read_partition, from_arrow_schema(_SPLITS_SCHEMA))
        .withColumns(decoded_columns)
    )


def file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified ``Folder`` path to a PyArrow file system and path."""
    scheme, _, location = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{location.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _resolve_existing_folder(spark: SparkSession, folder: str) -> str:
    root = Folder(spark, folder)
    if not root.exists():
        raise DataError(f"The folder {root.path} does not exist.")
    return root.path


def _entries(
    files: fs.FileSystem, path: str, task_id: int, num_tasks: int
) -> Iterator[fs.FileInfo]:
    """Yield the direct children of ``path`` whose name prefix hashes to ``task_id``."""

    def is_assigned(name: str) -> bool:
        return zlib.crc32(os.fsencode(name)[:_PREFIX_BYTES]) % num_tasks == task_id

    if not isinstance(files, fs.LocalFileSystem):
        yield from (
            entry
            for entry in files.get_file_info(fs.FileSelector(path))
            if is_assigned(entry.base_name)
        )
        return
    # On a mounted file system, listing names is cheap but fetching each file's size is slow, so filter by name first.
    with os.scandir(path) as entries:
        yield from (
            files.get_file_info(entry.path)
            for entry in entries
            if is_assigned(entry.name)
        )


def _list_entry_recursively(
    files: fs.FileSystem, entry: fs.FileInfo
) -> list[fs.FileInfo]:
    is_folder = entry.type == fs.FileType.Directory
    return (
        files.get_file_info(fs.FileSelector(entry.path, recursive=True))
        if is_folder
        else [entry]
    )


def _to_listing_batches(
    root: str, path: str, entries: Iterable[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    rows = (
        (entry.path[len(path) + 1 :], root, entry.size, entry.mtime_ns)
        for entry in entries
        if entry.is_file
    )
    while batch_rows := list(itertools.islice(rows, _LISTING_BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), _LISTING_SCHEMA)


def _header_and_lines(
    stream: io.BufferedReader, start: int, end: int
) -> tuple[bytes | None, bytes]:
    """Return the first non-empty line without its terminator, and any later lines starting in ``[start, end)``."""
    header = stream.readline().removeprefix(_BYTE_ORDER_MARK)
    while header in (b"\n", b"\r\n"):
        header = stream.readline()
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    body = stream.read(max(end - stream.tell(), 0))
    if body and not body.endswith(b"\n"):
        body += stream.readline()
    return header.removesuffix(b"\r\n").removesuffix(b"\n") or None, body

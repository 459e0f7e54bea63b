"""Read WARC archives in parallel splits, with boundary-chain verification.

A task that starts mid-archive can only find records by searching for the WARC magic bytes, but a payload may also
contain those bytes, or even an entire archive. Each occurrence is therefore treated as a candidate record whose
header points to the offset of the next one. Only candidates reachable from the start of the file are real records.
Pointer jumping finds them in a logarithmic number of joins, which shuffle offsets rather than payloads.

All file access goes through Spark's built-in reader, so any storage system that Spark supports will work.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.llm.warc_format import BLANK_LINE, HEADER_FIELDS, MAGIC, parse_records
from metrogauge.operators.ordered import max_before, scan, sum_before
from metrogauge.operators.skew import skew_aware_semi_join, salted_join
from metrogauge.session import materialize

_LOCATION_KEY = ["file", "offset"]
_CONTENT_KEY = ["file", "checksum"]
_RECORD_COLUMNS = [
    *_LOCATION_KEY,
    "size",
    *HEADER_FIELDS,
    "payload_bytes",
    "payload_digest",
]


@dataclass(frozen=True)
class WarcReadResult:
    # One row per record: ``file``, ``offset``, ``size``, the ``HEADER_FIELDS``, and the ``payload_bytes``
    # and ``payload_digest`` (Base32-encoded SHA-1) computed from the actual payload.
    records: DataFrame
    # The ``file``, ``offset`` and ``reason`` of each rejected candidate: ``embedded`` (inside another record),
    # ``damaged`` (reachable but malformed) or ``unreachable`` (after a break in the chain).
    rejected: DataFrame


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> WarcReadResult:
    """Read the archives at ``path``. If ``payloads`` is true, include a binary ``payload`` column.

    A record is valid if it is reachable and its two trailing line breaks end exactly at the next candidate or at
    the end of the file. Empty payloads, binary payloads and duplicate records are allowed. A compressed archive is
    read by a single task, and its offsets refer to uncompressed bytes. Empty archives produce no rows.
    """
    fragments = _read_fragments(spark, path)
    candidates = materialize(_mark_reachable(_parse_candidates(fragments)))

    # Nearly every record is a single fragment. Records that contain the magic bytes must be reassembled.
    intact_records = candidates.filter("reached AND whole")
    owner_range = max_before(
        "IF(reached, named_struct('start', offset, 'end', successor), NULL)"
    )
    remaining = scan(
        candidates.filter("NOT (reached AND whole)"),
        ["file"],
        ["offset"],
        {"owner": owner_range},
        "split",
    )
    remaining = materialize(
        remaining.withColumn(
            "owner",
            F.expr("IF(reached, offset, IF(offset < owner.end, owner.start, NULL))"),
        )
    )
    reassembled = _reassemble_records(remaining.filter("owner IS NOT NULL"), fragments)

    columns = [*_RECORD_COLUMNS, "payload"] if payloads else _RECORD_COLUMNS
    reassembled = materialize(reassembled.filter("whole").select(*columns))
    if payloads:
        unique_payloads = (
            parse_records(fragments)
            .select(*_CONTENT_KEY, "payload")
            .dropDuplicates(_CONTENT_KEY)
        )
        intact_records = salted_join(
            intact_records, unique_payloads, _CONTENT_KEY, ["offset"]
        )
    return WarcReadResult(
        intact_records.select(*columns).unionByName(reassembled),
        _get_rejected_records(remaining, reassembled),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the record it references, or with nulls if that record is missing."""
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).selectExpr(
        "record_id AS refers_to", *payload_columns
    )
    revisits = records.filter(is_revisit).drop(*payload_columns)
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        _LOCATION_KEY,
        "left",
    )
    return records.filter(~is_revisit).unionByName(resolved)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read fragments delimited by the magic bytes, each with its input ``split`` and its ``ordinal`` in that split."""
    fragments = spark.read.text(path, lineSep=MAGIC).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS ordinal",
        f"CAST(concat('{MAGIC}', value) AS BINARY) AS bytes",
    )
    # Identify fragments by checksum, because Spark may split the files differently on a later read.
    return fragments.selectExpr(
        "*",
        "CAST(length(bytes) AS BIGINT) AS size",
        "unhex(sha2(bytes, 256)) AS checksum",
    )


def _parse_candidates(fragments: DataFrame) -> DataFrame:
    """Parse each fragment's header and add its ``offset`` and ``successor`` offset (null if the header gives none)."""
    headers = materialize(parse_records(fragments).drop("bytes", "payload"))
    prefix_sums = {
        "offset": sum_before("size"),
        "header_no": sum_before("CAST(isnotnull(header_bytes) AS INT)"),
    }
    candidates = scan(headers, ["file"], ["ordinal"], prefix_sums, "split")
    # A file's first fragment (usually empty) precedes the first magic bytes, but still had them prepended on read.
    candidates = candidates.filter("offset > 0").withColumn(
        "offset", F.col("offset") - len(MAGIC)
    )

    # A header that contains the magic bytes, e.g. in a URL, continues in the following fragments.
    header_window = Window.partitionBy("file", "header_no").orderBy(F.desc("offset"))
    block_start = F.max(F.expr("offset + header_bytes")).over(header_window)
    block_end = block_start + F.last("block_bytes", ignorenulls=True).over(
        header_window
    )
    return candidates.withColumn(
        "successor", F.when(F.col("has_version"), block_end + len(BLANK_LINE))
    )


def _mark_reachable(candidates: DataFrame) -> DataFrame:
    """Add a ``reached`` flag indicating whether each candidate is reachable from the start of its file."""
    # Within a split, candidates that each point to the adjacent one form a run, which is traversed in one jump.
    split_window = Window.partitionBy("file", "split").orderBy("offset")
    is_run_start = ~F.lag("whole", default=False).over(split_window)
    candidates = candidates.withColumn("run", F.when(is_run_start, F.col("offset")))
    candidates = materialize(
        candidates.withColumn("run", F.max("run").over(split_window))
    )

    run_lookup = candidates.selectExpr("file", "offset AS entry", "run AS target")
    run_exits = candidates.groupBy("file", "run").agg(
        F.expr("max_by(successor, offset) AS entry")
    )
    jumps = salted_join(run_exits, run_lookup, ["file", "entry"], ["run"])
    reachable_runs = _find_reachable_runs(
        run_lookup.filter("entry = 0").withColumnRenamed("target", "run"), jumps
    )
    joined = candidates.join(reachable_runs, ["file", "run"], "left")
    return joined.withColumn(
        "reached", F.expr("coalesce(offset >= entry, false)")
    ).drop("run", "entry")


def _find_reachable_runs(visited: DataFrame, jumps: DataFrame) -> DataFrame:
    """Return every ``run`` reachable from the ``visited`` runs via ``jumps``, with its ``entry`` offset.

    After n iterations, the first 2^n runs of each chain are visited and each jump spans 2^n runs.
    """
    while True:
        jumps = materialize(jumps)
        frontier = jumps.join(visited, ["file", "run"], "left_semi").selectExpr(
            "file", "entry", "target AS run"
        )
        frontier = materialize(frontier)
        if frontier.isEmpty():
            return visited
        visited = materialize(visited.unionByName(frontier).repartition("file", "run"))
        first_hops = jumps.selectExpr("file", "run AS origin", "target AS run")
        two_hop_jumps = salted_join(first_hops, jumps, ["file", "run"], ["origin"])
        jumps = two_hop_jumps.selectExpr("file", "origin AS run", "entry", "target")


def _reassemble_records(parts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Concatenate and parse the ``parts`` of each ``owner``. The files are re-read only if ``parts`` is non-empty."""
    parts = parts.select(*_CONTENT_KEY, "owner", "offset")
    matched = skew_aware_semi_join(
        fragments.select(*_CONTENT_KEY, "ordinal", "bytes"),
        parts.select(*_CONTENT_KEY),
        ["ordinal"],
    )
    part_bytes = salted_join(
        parts,
        matched.drop("ordinal").dropDuplicates(_CONTENT_KEY),
        _CONTENT_KEY,
        ["offset"],
    )
    sorted_parts = (
        "sort_array(collect_list(struct(offset, CAST(bytes AS STRING) AS text))).text"
    )
    merged = part_bytes.groupBy("file", "owner").agg(
        F.expr(f"CAST(array_join({sorted_parts}, '') AS BINARY) AS bytes")
    )
    return parse_records(
        merged.selectExpr(
            "file", "owner AS offset", "bytes", "CAST(length(bytes) AS BIGINT) AS size"
        )
    )


def _get_rejected_records(candidates: DataFrame, reassembled: DataFrame) -> DataFrame:
    valid_owners = reassembled.selectExpr("file", "offset AS owner", "true AS sound")
    reason = "CASE WHEN sound THEN 'embedded' WHEN reached THEN 'damaged' ELSE 'unreachable' END AS reason"
    joined = candidates.join(valid_owners, ["file", "owner"], "left")
    return joined.filter("sound IS NULL OR NOT reached").selectExpr(
        *_LOCATION_KEY, reason
    )

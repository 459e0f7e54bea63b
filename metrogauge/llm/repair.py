"""Repair conversations so that an optional system turn is followed by alternating user and assistant turns.

Spark flags faulty turns and encodes each conversation as a shape string, for which ``edit_search`` finds the
minimum-cost edits. Conversations with the same shape share a cached search, and their text is shuffled once.

Long conversations get exactly the same edits without being collected into one task. They are split into segments, and
the best path through each segment is computed for every pair of states. A tree reduction combines those paths bottom-up
and propagates the chosen states top-down. Each segment is then searched again between its own entry and goal states.
"""

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from metrogauge.llm import edit_search
from metrogauge.llm.batches import iter_chunk_slices
from metrogauge.llm.documents import text_or_empty
from metrogauge.llm.edit_search import END, OPEN_STATES, START, USER, SegmentPath
from metrogauge.operators.ordered import (
    SlicedWindowFunction,
    next_value,
    previous,
    scan,
    scan_whole,
    sum_before,
)
from metrogauge.operators.skew import skew_aware_anti_join, skew_aware_semi_join
from metrogauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

FAULT_TYPES = ("blank", "duplicate", "truncated")

_SUMMARY_METRICS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_SUMMARIES_PER_BATCH = 4096
_STEPS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "done": pa.int32(),
            "state": pa.int32(),
        }
    )
)
_SEGMENT_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "goal": pa.int32(),
            "cost": pa.int64(),
            "via": pa.list_(pa.int32()),
        }
    )
)

Scan = Callable[
    [DataFrame, Sequence[str], Sequence[str], Mapping[str, SlicedWindowFunction]],
    DataFrame,
]


def repair_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = 256,
    fan_in: int = 256,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``, one per row.

    ``edit`` is K to keep a turn (cost 0), R to relabel it as user or assistant (2), D to delete it (3) or I to insert
    an empty turn (2). Ties between edit scripts are broken lexicographically. A turn's ``fault`` is the first that
    applies: blank; duplicate, if its role and text occurred earlier; truncated, if it does not end in one of ``.!?``.
    Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1.

    Each row has ``conv_id``, an increasing ``step``, the ``edit`` and its ``cost``, and the resulting ``role`` and
    ``text``, so filtering out D rows gives the repaired conversation. The remaining columns describe the original turn
    and are null for insertions: ``turn``, ``old_role``, ``fault``, ``gap`` (the count of missing turn numbers before
    it) and ``illegal`` (whether the role transition from the previous turn is invalid).

    Turns are ordered by number (nulls first), role and text, so a repeated row is a duplicate. A null role or text is
    treated as empty, and null is a valid conversation id. Texts and conversations are never truncated;
    ``segment_turns`` and ``fan_in`` only affect performance. Other columns are ignored, and empty input returns no rows.
    """
    if segment_turns < 1 or fan_in < 2:
        raise ValueError("A segment needs a turn, and the fan-in must be at least 2.")
    turns = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        text_or_empty(F.col(role_col).cast("string")).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    long_conversations = materialize(
        turns.groupBy("conversation").count().where(F.col("count") > segment_turns)
    )
    max_turns = long_conversations.selectExpr("max(count)").first()[0]
    short_conv_turns = (
        skew_aware_anti_join(turns, long_conversations.drop("count"), ["turn"])
        if max_turns
        else turns
    )
    short_conv_segments = _split_into_segments(
        _flag_faults(short_conv_turns.repartition("conversation"), scan_whole),
        segment_turns,
    )
    edits = _compute_edits(
        short_conv_segments.selectExpr("*", f"{START} AS entry", f"{END} AS goal")
    )
    if not max_turns:
        return edits

    long_conv_turns = materialize(
        skew_aware_semi_join(turns, long_conversations.drop("count"), ["turn"])
    )
    long_conv_segments = materialize(
        _split_into_segments(_flag_faults(long_conv_turns, scan), segment_turns)
    )
    routes = _find_best_routes(
        _compute_segment_paths(long_conv_segments),
        math.ceil(max_turns / segment_turns),
        fan_in,
    )
    return edits.unionByName(
        _compute_edits(
            long_conv_segments.join(routes.hint("merge"), ["conversation", "node"])
        )
    )


def summarize_repairs(
    edits: DataFrame, expected_conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize the output of ``repair_conversations``, one row per conversation, to validate and compare repairs.

    Each row has ``conv_id``, the totals ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` and ``cost``,
    ``audit`` (the concatenated edit codes) and ``repaired_sha256`` (the hash of the repaired turns as ``role:text``
    lines). A ``conv_id`` in ``expected_conversations`` with no turns gets zeros, an empty audit and the hash of an
    empty string.

    SHA-256 cannot be parallelized, so each conversation streams through a single task, which buffers only the audit.
    """
    rows = edits.selectExpr(
        "conv_id",
        "step",
        "edit",
        "coalesce(gap, 0) AS gaps",
        *[f"bigint(fault <=> '{fault}') AS {fault}" for fault in FAULT_TYPES],
        "bigint(illegal <=> true) AS illegal",
        "cost",
        "binary(IF(edit = 'D', '', role || ':' || text)) AS line",
    )
    if expected_conversations is not None:
        placeholder_exprs = (
            "0 AS step",
            "'' AS edit",
            *[f"0 AS {name}" for name in _SUMMARY_METRICS],
            "X'' AS line",
        )
        rows = rows.unionByName(
            expected_conversations.select("conv_id")
            .distinct()
            .selectExpr("*", *placeholder_exprs)
        )
    summary_ddl = ", ".join(
        [
            *(f"{name} bigint" for name in _SUMMARY_METRICS),
            "audit string, repaired_sha256 string",
        ]
    )
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(summary_ddl)])
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(_summarize_batches, schema)
    )


def _flag_faults(turns: DataFrame, scan_groups: Scan) -> DataFrame:
    """Add each turn's ``position``, ``is_last`` and ``fault``, and check its number and role against the prior turn."""
    last_char_expr = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
    hashed_turns = turns.selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest", f"{last_char_expr} AS ending"
    )
    numbered_turns = scan_groups(
        hashed_turns,
        ["conversation", "role", "digest"],
        ["turn"],
        {"repeat": sum_before("1")},
    )
    window_functions = {
        "position": sum_before("1"),
        "before": previous("struct(turn, role)"),
        "more": next_value("true"),
    }
    return scan_groups(
        numbered_turns,
        ["conversation"],
        ["turn", "role", "text", "repeat"],
        window_functions,
    ).selectExpr(
        *turns.columns,
        "position",
        "more IS NULL AS is_last",
        """CASE WHEN ending = '' THEN 'blank' WHEN repeat > 0 THEN 'duplicate'
                WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
        "greatest(turn - before.turn - 1, 0) AS gap",
        "position > 0 AND left(before.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au') AS illegal",
    )


def _split_into_segments(flagged_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split each conversation into sorted ``turns`` arrays of up to ``segment_turns``, with ``node`` and ``shape``."""
    segments = flagged_turns.groupBy(
        "conversation", F.expr(f"position DIV {segment_turns:d} AS node")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(position, turn, role, text, fault, gap, illegal))) AS turns"
        ),
        F.expr("bool_or(is_last) AS is_last"),
    )
    role_code_expr = "IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?')"
    fault_code_expr = "CASE WHEN t.fault IS NULL THEN '.' WHEN t.fault = 'truncated' THEN '~' ELSE 'x' END"
    return segments.withColumn(
        "shape",
        F.expr(
            f"array_join(transform(turns, t -> {role_code_expr} || {fault_code_expr}), '')"
        ),
    )


def _compute_edits(segments: DataFrame) -> DataFrame:
    """Find each segment's minimum-cost edits from state ``entry`` to state ``goal`` and apply them to its turns."""

    @F.arrow_udf(from_arrow_type(_STEPS_TYPE))
    def search_edits(
        shapes: pa.Array, entry_states: pa.Array, goal_states: pa.Array
    ) -> pa.Array:
        search_args = (
            shapes.to_pylist(),
            entry_states.to_pylist(),
            goal_states.to_pylist(),
        )
        return pa.array(
            map(cache(edit_search.cheapest_edits), *search_args), _STEPS_TYPE
        )

    original_turn_expr = "IF(s.edit = 'I', NULL, turns[s.done - 1])"
    step_expr = "2 * (turns[0].position + s.done) - int(s.edit <> 'I')"
    explode_expr = f"inline_outer(transform(steps, s -> named_struct('s', s, 'step', {step_expr}, 'old', {original_turn_expr})))"
    segments_with_steps = segments.withColumn(
        "steps", search_edits("shape", "entry", "goal")
    )
    return segments_with_steps.selectExpr("conversation", explode_expr).selectExpr(
        "conversation.id AS conv_id",
        "step",
        "s.edit",
        "s.cost",
        f"CASE WHEN s.edit IN ('K', 'D') THEN old.role WHEN s.state = {USER} THEN 'user' ELSE 'assistant' END AS role",
        "coalesce(old.text, '') AS text",
        "old.turn",
        "old.role AS old_role",
        "old.fault",
        "old.gap",
        "old.illegal",
    )


def _compute_segment_paths(segments: DataFrame) -> DataFrame:
    """Compute each segment's paths as ``crossings``. A conversation must begin at ``START`` and finish at ``END``."""

    def find_paths(shape: str, is_first: bool, is_last: bool) -> list[SegmentPath]:
        return edit_search.crossings(
            shape,
            [START] if is_first else OPEN_STATES,
            [END] if is_last else OPEN_STATES,
        )

    @F.arrow_udf(from_arrow_type(_SEGMENT_PATHS_TYPE))
    def find_paths_udf(
        shapes: pa.Array, first_flags: pa.Array, last_flags: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                cache(find_paths),
                shapes.to_pylist(),
                first_flags.to_pylist(),
                last_flags.to_pylist(),
            ),
            _SEGMENT_PATHS_TYPE,
        )

    return segments.select(
        "conversation",
        "node",
        find_paths_udf("shape", F.col("node") == 0, "is_last").alias("crossings"),
    )


def _find_best_routes(nodes: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Return each node's ``entry`` and ``goal`` states on the minimum-cost path through its conversation."""
    if max_nodes == 1:
        return nodes.selectExpr(
            "conversation", "node", f"{START} AS entry", f"{END} AS goal"
        )

    @F.arrow_udf(from_arrow_type(_SEGMENT_PATHS_TYPE))
    def chain_child_paths(sibling_groups: pa.Array) -> pa.Array:
        def to_segment_paths(child: list[dict]) -> list[SegmentPath]:
            return [
                SegmentPath(path["entry"], path["goal"], path["cost"]) for path in child
            ]

        return pa.array(
            [
                reduce(edit_search.chain, map(to_segment_paths, siblings.as_py()))
                for siblings in sibling_groups
            ],
            _SEGMENT_PATHS_TYPE,
        )

    children = F.expr(
        "sort_array(collect_list(struct(node, crossings))).crossings AS children"
    )
    children_by_parent = nodes.groupBy(
        "conversation", F.expr(f"node DIV {fan_in:d} AS parent")
    ).agg(children)
    parents = materialize(
        children_by_parent.select(
            "conversation",
            F.col("parent").alias("node"),
            chain_child_paths("children").alias("crossings"),
        )
    )
    parent_routes = _find_best_routes(parents, math.ceil(max_nodes / fan_in), fan_in)
    parents_with_routes = parents.join(
        parent_routes.hint("merge"), ["conversation", "node"]
    )
    via_expr = (
        "filter(crossings, way -> way.entry = entry AND way.goal = goal)[0].via AS via"
    )
    child_routes = parents_with_routes.selectExpr("*", via_expr).selectExpr(
        "conversation",
        "node",
        "posexplode(zip_with(array(entry) || via, via || array(goal), (a, b) -> array(a, b)))",
    )
    return child_routes.selectExpr(
        "conversation",
        f"node * {fan_in:d} + pos AS node",
        "col[0] AS entry",
        "col[1] AS goal",
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the sorted edits of each conversation, which may span any number of batches."""
    if (first_batch := next(batches, None)) is None:
        return
    string_fields = {"audit": pa.string(), "repaired_sha256": pa.string()}
    summary_type = pa.struct(
        {
            "conv_id": first_batch["conv_id"].type,
            **dict.fromkeys(_SUMMARY_METRICS, pa.int64()),
            **string_fields,
        }
    )

    def iter_edits() -> Iterator[tuple]:
        for batch in itertools.chain([first_batch], batches):
            for chunk_slice in iter_chunk_slices(batch["line"]):
                yield from zip(
                    *(
                        batch[name][chunk_slice].to_pylist()
                        for name in ("conv_id", "edit", "line", *_SUMMARY_METRICS)
                    )
                )

    def summarize_conversation(conv_id: object, edits: Iterator[tuple]) -> tuple:
        totals, audit, digest, separator = (
            [0] * len(_SUMMARY_METRICS),
            bytearray(),
            hashlib.sha256(),
            b"",
        )
        for _, edit, line, *counts in edits:
            totals = [total + count for total, count in zip(totals, counts)]
            audit += edit.encode()
            if line:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, *totals, audit.decode(), digest.hexdigest()

    summaries = itertools.starmap(
        summarize_conversation, itertools.groupby(iter_edits(), itemgetter(0))
    )
    while summary_batch := list(itertools.islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(summary_batch, summary_type))

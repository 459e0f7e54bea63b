"""Chat formatting with perspective rotation, using native Spark expressions.

A multi-party conversation yields one training example per participant: that speaker takes the assistant role,
all other participants become named users, and the loss is computed only on the assistant's turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.documents import text_or_empty
from metrogauge.operators.ordered import scan, scan_whole, sum_before
from metrogauge.operators.skew import find_hot_keys, sharded_join
from metrogauge.session import rows_per_task


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``naming`` and speaker name (users only), ``lead_in``, text, ``closing``."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    lead_in: str = "\n"
    closing: str = "<|im_end|>"
    # Appended to every turn and always excluded from the loss.
    separator: str = "\n"
    unknown_name: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrator: str = "system",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render each conversation once per participant, returning one row per perspective and turn.

    The output has ``conv_id``, ``perspective`` (the speaker in the assistant role), the turn's zero-based ``position``,
    its ``turn`` number, ``speaker``, ``role`` and rendered ``text``. Concatenating a perspective's texts by position
    gives the full, untruncated conversation, in which each turn spans ``start`` to ``end``. When ``train`` is true,
    ``loss_start`` and ``loss_end`` span the turn's content and closing marker; otherwise they are null. Offsets are in
    code points, end exclusive. They are computed from lengths, so template markers inside a text do not affect them.

    The ``narrator`` always has the system role and is not a participant. A null speaker is not a participant either,
    and is rendered as a user with the template's ``unknown_name``. A conversation without participants is rendered
    once, with a null perspective and no training turns. Null text is treated as empty, null turn numbers sort last,
    and null is a valid conversation id. Ties on turn number are broken by speaker and then text, and duplicate rows
    are all rendered. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
        F.isnull(turn_col).alias("unnumbered"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        text_or_empty(text_col).alias("text"),
    )
    participants = turns.filter(F.col("speaker") != narrator).selectExpr(
        "conversation", "speaker AS perspective"
    )
    hot_keys = find_hot_keys(turns, ["conversation"])

    # Compute base offsets with no speaker as the assistant. Each perspective changes only its own turns' headers.
    suffix = template.closing + template.separator
    base_role = F.when(F.col("speaker") == narrator, "system").otherwise("user")
    base_header_len = F.length(_render_turn_header(base_role, template))
    prefix_sums = {
        "position": sum_before("1"),
        "chars": sum_before(base_header_len + F.length("text") + len(suffix)),
    }
    indexed = (scan if hot_keys else scan_whole)(
        turns, ["conversation"], ["unnumbered", "turn", "speaker", "text"], prefix_sums
    )
    rotated = sharded_join(
        indexed,
        participants.distinct(),
        ["conversation"],
        ["position"],
        hot_keys,
        "left",
    )

    rotated = rotated.withColumn("train", F.expr("(speaker = perspective) IS TRUE"))
    rotated = rotated.withColumn(
        "role", F.when(F.col("train"), "assistant").otherwise(base_role)
    )
    rotated = rotated.withColumn("header", _render_turn_header(F.col("role"), template))
    scan_args = (
        ["conversation", "perspective"],
        ["position"],
        {"shift": sum_before(F.length("header") - base_header_len)},
    )
    slice_expr = f"position DIV {rows_per_task(turns.sparkSession)}"
    shifted = (
        scan(rotated, *scan_args, slice_by=slice_expr)
        if hot_keys
        else scan_whole(rotated, *scan_args)
    )

    start = F.col("chars") + F.col("shift")
    end = start + F.length("header") + F.length("text") + len(suffix)
    return shifted.select(
        F.col("conversation.id").alias("conv_id"),
        "perspective",
        "position",
        "turn",
        "speaker",
        "role",
        F.concat("header", "text", F.lit(suffix)).alias("text"),
        start.alias("start"),
        end.alias("end"),
        "train",
        F.when(F.col("train"), start + F.length("header")).alias("loss_start"),
        F.when(F.col("train"), end - len(template.separator)).alias("loss_end"),
    )


def _render_turn_header(role: Column, template: ChatTemplate) -> Column:
    """Build the header that precedes a turn's text from ``role`` and the row's ``speaker``."""
    name = F.translate(
        F.coalesce("speaker", F.lit(template.unknown_name)), "\r\n", "  "
    )
    name_field = F.when(
        role == "user", F.concat(F.lit(template.naming), name)
    ).otherwise("")
    return F.concat(F.lit(template.opening), role, name_field, F.lit(template.lead_in))

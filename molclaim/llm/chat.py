"""Conversation formatting for training: turn order validation, template rendering and loss masks.

No step needs a whole conversation in one partition. Turns are grouped into blocks of consecutive turn numbers, and
one summary row per block carries the state machine's state and the turn count to the next. A block that is too large
for one task because of duplicate or null turn numbers is range-partitioned into slices, each treated as its own block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from molclaim.llm.chat_template import (
    INSTRUCT,
    START_STATE,
    ChatTemplate,
    Segment,
    Slot,
)
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import TASK_ROWS
from molclaim.runtime.sized import SizedTable

BLOCK_TURNS = 1024


@dataclass(frozen=True)
class _BlockStartStates(SizedTable):
    """The start state of each block in multi-part conversations, plus the number of turns in oversized blocks."""

    crowded_turns: int = 0


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Compute ``position``, ``is_allowed`` and ``segments`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    Segments are pairs of ``text`` and ``loss``. A turn with an invalid transition is flagged, but is still rendered
    and still updates the state, so errors do not cascade. A null role or text is treated as empty, and null ids form
    one conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. Texts are never truncated, and other columns are ignored.
    """
    return _run_state_machine(turns, template, block_turns).drop("block", "is_whole")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Concatenate each conversation's turns from ``format_turns`` into rows of at most ``block_turns`` turns.

    Each row has ``conv_id``, the ``first_position`` and ``n_turns`` it covers, ``is_whole`` (false for one part of a
    split conversation), ``text``, ``loss_spans`` (the zero-based ``start`` and ``end`` code point offsets of each loss
    segment), the number of ``misplaced_turns``, and ``is_complete`` (whether the row ends in a final state).
    A filter on ``is_whole`` is pushed down below the shuffle of the turns.
    """
    rendered_df = _run_state_machine(turns, template, block_turns)
    conversations_df = rendered_df.groupBy(
        "conv_id", "block", "is_whole", expr(f"position div {block_turns}")
    ).agg(
        expr("min(position) AS first_position"),
        expr("count(*) AS n_turns"),
        expr(
            "flatten(sort_array(collect_list(struct(position, segments))).segments) AS segments"
        ),
        expr("count_if(NOT is_allowed) AS misplaced_turns"),
        max_by("role", "position").isin(*template.final).alias("is_complete"),
    )
    loss_spans_expr = """aggregate(
        segments,
        struct(0L AS at, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans),
        (so_far, segment) -> struct(
            so_far.at + length(segment.text) AS at,
            if(
                segment.loss,
                array_append(so_far.spans, struct(so_far.at AS start, so_far.at + length(segment.text) AS end)),
                so_far.spans) AS spans),
        so_far -> so_far.spans) AS loss_spans"""
    range_cols = ("first_position", "n_turns", "is_whole")
    text_expr = "array_join(segments.text, '') AS text"
    return conversations_df.selectExpr(
        "conv_id",
        *range_cols,
        text_expr,
        loss_spans_expr,
        "misplaced_turns",
        "is_complete",
    )


def _run_state_machine(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    df = turns.selectExpr(
        "conv_id",
        f"nvl(bigint(turn), {(1 << 63) - 1}) AS number",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    ).withColumn(
        "block",
        expr(f"struct(conv_id, number div {block_turns} AS number, 0 AS slice)"),
    )

    df = _with_block_start_states(df, block_turns).withColumn(
        "is_whole", isnull("turns_before")
    )
    turn_window = Window.partitionBy("block", "is_whole").orderBy(
        "number", "role", "text"
    )
    positioned_df = df.withColumns(
        {
            "position": expr("nvl(turns_before, 0)")
            + row_number().over(turn_window)
            - 1,
            "state": coalesce(lag("role").over(turn_window), "role_before"),
        }
    )

    is_allowed = lit(False)
    segments = _render_segments(template.fallback, template)
    for state, roles in template.transitions.items():
        is_allowed |= col("state").eqNullSafe(
            None if state == START_STATE else state
        ) & col("role").isin(*roles)
    for role, layout in template.segments.items():
        segments = when(
            col("role") == role, _render_segments(layout, template)
        ).otherwise(segments)
    rendered_df = positioned_df.withColumns(
        {"is_allowed": is_allowed, "segments": segments}
    )
    return rendered_df.select(
        "conv_id", "block", "is_whole", "position", "role", "is_allowed", "segments"
    )


def _with_block_start_states(df: DataFrame, block_turns: int) -> DataFrame:
    """Add ``turns_before`` and ``role_before`` for each row's block; both are null if the conversation is not split."""
    max_task_rows = max(TASK_ROWS.of(df.sparkSession), block_turns)
    start_states = _compute_block_start_states(df, block_turns, max_task_rows)
    if start_states.crowded_turns:
        oversized_blocks_df = SizedTable.write(
            start_states.rows.where(f"turns > {max_task_rows}").select("block")
        ).for_join()
        skewed_df = df.join(oversized_blocks_df, "block", "left_semi").withColumn(
            "tie", monotonically_increasing_id()
        )
        sort_cols = ("conv_id", "number", "role", "text", "tie")
        # Materialize both the tiebreakers and the slice assignments so that task retries are deterministic.
        slices_df = materialize(skewed_df).repartitionByRange(
            math.ceil(start_states.crowded_turns / max_task_rows), *sort_cols
        )
        slices_df = slices_df.withColumn(
            "block", col("block").withField("slice", spark_partition_id())
        )
        df = df.join(oversized_blocks_df, "block", "left_anti").unionByName(
            materialize(slices_df.drop("tie"))
        )
        start_states = _compute_block_start_states(df, block_turns, max_task_rows)
    return df.join(
        start_states.select("block", "turns_before", "role_before").for_join(),
        "block",
        "left",
    )


def _compute_block_start_states(
    df: DataFrame, block_turns: int, max_task_rows: int
) -> _BlockStartStates:
    block_window = Window.partitionBy("block.conv_id").orderBy(
        "block.number", "block.slice"
    )
    summaries_df = (
        df.groupBy("block")
        .agg(
            expr("count(*) AS turns"),
            expr("max(struct(number, role)).role AS last_role"),
        )
        .withColumn("turns_before", F.sum("turns").over(block_window) - col("turns"))
        .withColumn("role_before", lag("last_role").over(block_window))
        .withColumn("next_turns", lead("turns").over(block_window))
        .where(f"turns_before > 0 OR next_turns > 0 OR turns > {block_turns}")
        .select("block", "turns", "turns_before", "role_before")
    )
    return _BlockStartStates.write(
        summaries_df,
        crowded_turns=f"nvl(sum(if(turns > {max_task_rows}, turns, 0)), 0)",
    )


def _render_segments(layout: Sequence[Segment], template: ChatTemplate) -> Column:
    escape_pattern = "|".join(map(re.escape, ["\\", *template.control_strings]))

    def render_content(content: str | Slot) -> Column:
        if isinstance(content, str):
            return lit(content)
        return regexp_replace(content.value, f"(?s)(?={escape_pattern}).", r"$0\\")

    return array(
        *(
            struct(render_content(content).alias("text"), lit(loss).alias("loss"))
            for content, loss in layout
        )
    )

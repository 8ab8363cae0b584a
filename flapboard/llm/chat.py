"""Format conversations for training, using only built-in Spark functions.

A template defines the turn delimiters, the roles included in the loss mask, and a finite-state
machine that validates turn order. Control strings in message text are escaped, which prevents turn
injection and lets every formatted conversation be parsed back losslessly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    inline,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from flapboard.functions.frames import join_summary

# Transition table: current state -> {allowed role: next state}.
ALTERNATING_ROLE_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}
_REJECTED_STATE = ""
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting, loss masking and turn order rules for a conversation.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.
    The loss mask covers the text of ``loss_roles``, plus their ``turn_end`` if ``loss_on_end`` is
    set. In texts and roles, ``escape`` is doubled, and is inserted after the first character of
    both turn delimiters and each ``reserved`` string. The first key of ``transitions`` is the
    initial state.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_ROLE_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if (
            len(self.escape) != 1
            or len(self.role_end) != 1
            or self.escape == self.role_end
        ):
            raise ValueError(
                "escape and role_end must be two different single characters"
            )
        for control in self.controls:
            if len(control) < 2 or self.escape in control or self.role_end in control:
                raise ValueError(
                    f"{control!r} is too short to escape, or holds escape or role_end"
                )
        if (
            self.turn_start[0]
            in self.turn_start[1:] + self.turn_end[1:] + self.separator
        ):
            raise ValueError(
                "the first character of turn_start may only begin the markers"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in text."""
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def first_state(self) -> str:
        """The initial state of the state machine."""
        return next(iter(self.transitions))

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in ``text``."""
        pattern = "|".join(map(re.escape, (self.escape, *self.controls)))
        return regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Restore escaped ``text`` to its original value."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Aggregate turn-level rows into one training example per conversation.

    The output has ``conv_id``, ``segments`` (``text`` and ``loss``), ``formatted`` (the
    concatenated segments), ``first_invalid`` (zero-based index of the first rejected turn),
    ``is_valid`` (no turn was rejected) and ``is_complete`` (valid and ending in a final state).
    Invalid conversations are still formatted. Like a document, each example must fit in a single
    row; use :func:`format_turns` for longer conversations.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Each row with a null ID forms its own
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    turns = _to_turn_structs(turns, conv_id, turn, role, text)
    sorted_turns = sort_array(collect_list("spoken")).alias("turns")
    conversations_df = (
        turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(sorted_turns)
    )
    null_id_df = turns.where("conv_id IS NULL").select("conv_id", array("spoken"))
    rendered_df = conversations_df.union(null_id_df).select(
        "conv_id",
        flatten(transform("turns", lambda x: _build_segments(x, template))).alias(
            "segments"
        ),
        _run_state_machine(col("turns.role"), template, template.first_state).alias(
            "machine"
        ),
    )
    state = col("machine.state")
    is_valid = state != _REJECTED_STATE
    return rendered_df.select(
        "conv_id",
        "segments",
        array_join("segments.text", "").alias("formatted"),
        when(~is_valid, col("machine.accepted")).alias("first_invalid"),
        is_valid.alias("is_valid"),
        state.isin(*template.final_states).alias("is_complete"),
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    block_turns: int = 4096,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format conversations of any length like :func:`format_conversations`, one row per turn.

    The output has ``conv_id``, ``place`` (zero-based turn index), ``segments`` and ``is_valid``
    (this turn and all preceding turns were accepted). Each conversation is split into blocks of
    ``block_turns`` turn numbers. The state machine runs over each block from every possible state,
    so only the per-block results are combined in a single task.

    Nulls, ties, duplicates, extra columns and empty input are handled as in
    :func:`format_conversations`. A conversation's turns with a null turn number share one block.
    """
    if block_turns < 1:
        raise ValueError("a block must hold at least one turn")
    turns = _to_turn_structs(turns, conv_id, turn, role, text)
    keys = ["conv_id", "block"]
    block_id = coalesce(floor(col("spoken.turn") / block_turns), lit(_LAST_BLOCK))
    keyed_df = turns.where("conv_id IS NOT NULL").withColumn("block", block_id)
    index_in_block = row_number().over(Window.partitionBy(*keys).orderBy("spoken")) - 1
    indexed_df = join_summary(
        keyed_df.withColumn("within", index_in_block), _blocks(keyed_df, template), keys
    )

    turn_index = col("earlier") + col("within")
    segments = _build_segments(col("spoken"), template)
    is_valid_first_turn = (
        _run_state_machine(
            array("spoken.role"), template, template.first_state
        ).accepted
        > 0
    )
    null_id_df = turns.where("conv_id IS NULL").select(
        "conv_id", lit(0), segments, is_valid_first_turn
    )
    formatted_df = indexed_df.select(
        "conv_id", turn_index, segments, turn_index < col("accepted")
    ).union(null_id_df)
    return formatted_df.toDF("conv_id", "place", "segments", "is_valid")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    escape = re.escape(template.escape)
    role_end = re.escape(template.role_end)
    suffix = re.escape(template.turn_end + template.separator)
    turn_pattern = (
        rf"(?s)\A((?:[^{escape}{role_end}]|{escape}.)*+){role_end}(.*){suffix}\z"
    )

    def parse_turn(turn: Column) -> Column:
        role, text = (
            template.unescaped(regexp_extract(turn, turn_pattern, group))
            for group in (1, 2)
        )
        return struct(role.alias("role"), text.alias("text"))

    raw_turns = split(formatted, re.escape(template.turn_start))
    return transform(F.filter(raw_turns, lambda _, i: i > 0), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the segments included in the loss, in order, and unescape the result."""
    return template.unescaped(array_join(F.filter(segments, lambda x: x.loss).text, ""))


def _to_turn_structs(
    turns: DataFrame, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    """Project each row to ``conv_id`` and ``spoken``, a struct that sorts in turn order."""
    turn_struct = struct(
        col(turn).isNull().alias("is_unnumbered"),
        col(turn).alias("turn"),
        coalesce(col(role).cast("string"), lit("")).alias("role"),
        coalesce(col(text).cast("string"), lit("")).alias("text"),
    )
    return turns.select(col(conv_id).alias("conv_id"), turn_struct.alias("spoken"))


def _blocks(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Count each block's preceding turns (``earlier``) and its conversation's ``accepted`` turns."""
    roles = sort_array(collect_list(struct("spoken.turn", "spoken.role"))).role
    outcomes = map_from_arrays(
        lit(list(template.transitions)),
        array(
            *(
                _run_state_machine(roles, template, state)
                for state in template.transitions
            )
        ),
    )
    summary = struct("block", count("*").alias("turns"), outcomes.alias("outcomes"))
    blocks_df = turns.groupBy("conv_id", "block").agg(summary.alias("summary"))

    def merge_block(acc: Column, block: Column) -> Column:
        rejected = _state_struct(lit(_REJECTED_STATE), lit(0))
        outcome = coalesce(try_element_at(block.outcomes, acc.state), rejected)
        return _state_struct(outcome.state, acc.accepted + outcome.accepted)

    sorted_blocks = array_sort(
        collect_list("summary"), lambda a, b: _compare(a.block, b.block)
    )
    initial_state = _state_struct(lit(template.first_state), lit(0).cast("long"))
    accepted = aggregate(sorted_blocks, initial_state, merge_block).accepted
    conversations_df = blocks_df.groupBy("conv_id").agg(
        sorted_blocks.alias("blocks"), accepted.alias("accepted")
    )
    block_offset = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("block")
    ) - col("turns")
    exploded_df = conversations_df.select("conv_id", "accepted", inline("blocks"))
    return exploded_df.select(
        "conv_id", "block", "accepted", block_offset.alias("earlier")
    )


def _compare(left: Column, right: Column) -> Column:
    return (left > right).cast("int") - (left < right).cast("int")


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    role_end = lit(template.role_end)
    is_loss_role = turn.role.isin(*template.loss_roles)
    escaped_role_end = lit(template.escape + template.role_end)
    role = replace(template.escaped(turn.role), role_end, escaped_role_end)
    segments = (
        (concat(lit(template.turn_start), role, role_end), lit(False)),
        (template.escaped(turn.text), is_loss_role),
        (lit(template.turn_end), is_loss_role & lit(template.loss_on_end)),
        (lit(template.separator), lit(False)),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _run_state_machine(roles: Column, template: ChatTemplate, start: str) -> Column:
    """Return the resulting ``state`` and the number of turns ``accepted`` before any rejection."""

    def apply_transition(acc: Column, role: Column) -> Column:
        transition_exprs = [
            when((acc.state == state) & (role == allowed_role), target)
            for state, targets in template.transitions.items()
            for allowed_role, target in targets.items()
        ]
        state = coalesce(*transition_exprs, lit(_REJECTED_STATE))
        return _state_struct(
            state, acc.accepted + (state != _REJECTED_STATE).cast("int")
        )

    return aggregate(roles, _state_struct(lit(start), lit(0)), apply_transition)


def _state_struct(state: Column, accepted: Column) -> Column:
    return struct(state.alias("state"), accepted.alias("accepted"))

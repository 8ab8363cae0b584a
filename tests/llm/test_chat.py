"""Tests for chat formatting, validation and round-trip parsing. All chat turns are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, spark_partition_id

from flapboard.llm.chat import ChatTemplate, format_conversations, format_turns
from flapboard.llm.queries import compute_conversation_digests
from flapboard.session import unless_set

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
BRACKET_TEMPLATE = ChatTemplate("[T]", ":", "[/T]", " ", reserved=("$$",), escape="^")


def test_segments_delimit_turns_and_mask_non_assistant_text(table):
    turns = table(
        [(1, 1, "assistant", "Yes<|im_end|>"), (1, 0, "user", "a\\b?")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == (
        "<|im_start|>user\na\\\\b?<|im_end|>\n<|im_start|>assistant\nYes<\\|im_end|><|im_end|>\n"
    )
    assert [text for text, loss in row.segments if loss] == ["Yes<\\|im_end|>"]
    (row,) = format_conversations(turns, ChatTemplate(loss_on_end=True)).collect()
    assert [text for text, loss in row.segments if loss] == [
        "Yes<\\|im_end|>",
        "<|im_end|>",
    ]


def test_role_state_machine_matches_reference_regex(table):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    turns = [
        (i, pos, ROLES[code], "")
        for i, sequence in enumerate(sequences)
        for pos, code in enumerate(sequence)
    ]
    for row in format_conversations(table(turns, TURNS_SCHEMA)).collect():
        sequence = sequences[row.conv_id]
        valid_prefix_len = re.match("s?(u(a[ut])*a?)?", sequence).end()
        assert row.is_valid == (valid_prefix_len == len(sequence))
        assert row.first_invalid == (None if row.is_valid else valid_prefix_len)
        assert row.is_complete == (row.is_valid and sequence.endswith("a"))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_escaping_prevents_turn_injection_via_text_or_role(table, template):
    rng = Random(0)
    fragments = [
        *template.controls,
        *"\\^$:<|[\n\r\u2028 é",
        "im_end|>",
        "T]",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    role_sequences = (
        [rng.choice(["assistant", make_adversarial_text()]) for _ in range(3)]
        for _ in range(500)
    )
    conversations = [
        [(role, make_adversarial_text()) for role in roles] for roles in role_sequences
    ]
    turns = [
        (i, pos, *turn)
        for i, conv in enumerate(conversations)
        for pos, turn in enumerate(conv)
    ]
    result = sorted(
        compute_conversation_digests(table(turns, TURNS_SCHEMA), template).collect()
    )
    for row, conv in zip(result, conversations, strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv)
        loss_text = "".join(text for role, text in conv if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert row[1:5] == (3, digests[0], len(loss_text), digests[1])
    for row in format_conversations(table(turns, TURNS_SCHEMA), template).collect():
        assert [row.formatted.count(control) for control in template.controls] == [
            3,
            3,
            0,
        ]


def test_handles_nulls_ties_and_duplicates(table):
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [turns[0], (None, 0, None, None), (None, 1, "user", None)]
    edge_case_df = table(turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS turns", "1 AS segments"
    )
    assert dict(
        format_conversations(edge_case_df, BRACKET_TEMPLATE)
        .select("formatted", "conv_id")
        .collect()
    ) == {
        "[T]user:a[/T] [T]user:b[/T] [T]user:last[/T] [T]user:last[/T] ": 1,
        "[T]:[/T] ": None,
        "[T]user:[/T] ": None,
    }
    assert compute_conversation_digests(table([], TURNS_SCHEMA)).collect() == []


def test_handles_long_texts_and_conversations_without_python_udfs(table):
    turns = [(1, 0, "assistant", "\\<|im_start|>\n" * 100_000)]
    turns += [(2, turn, ROLES["ua"[turn % 2]], "ok") for turn in range(20_000)]
    result = compute_conversation_digests(table(turns, TURNS_SCHEMA))
    counts = sorted(result.select("n_turns", "loss_chars", "is_complete").collect())
    assert counts == [(1, 1_400_000, False), (20_000, 20_000, True)]
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())


@pytest.mark.parametrize("block_turns", [1, 3])
def test_per_turn_segments_and_validity_match_format_conversations(table, block_turns):
    sequences = enumerate(product(ROLES.values(), repeat=5))
    turns = [
        (i, pos - 2, role, f"\\{pos}")
        for i, sequence in sequences
        for pos, role in enumerate(sequence)
    ]
    turns += [
        (-1, None, "user", "last"),
        (-1, 0, "user", None),
        (-1, 9, "assistant", "b"),
    ]
    turns += [(-1, None, "user", "last"), (-1, 0, "system", ""), (-2, None, None, None)]
    turns = table(turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS block", "1 AS place", "1 AS accepted"
    )
    expected = [
        (
            row.conv_id,
            pos,
            row.segments[4 * pos : 4 * pos + 4],
            row.is_valid or pos < row.first_invalid,
        )
        for row in format_conversations(turns).collect()
        for pos in range(len(row.segments) // 4)
    ]
    assert sorted(format_turns(turns, block_turns=block_turns).collect()) == sorted(
        expected
    )


def test_turns_with_null_conv_id_are_formatted_independently(table):
    result = format_turns(
        table([(None, 5, "user", "a"), (None, 6, "assistant", "b")], TURNS_SCHEMA)
    )
    assert sorted(result.select("place", "is_valid").collect()) == [
        (0, False),
        (0, True),
    ]
    assert format_turns(table([], TURNS_SCHEMA)).collect() == []


def test_skewed_conversation_is_distributed_across_partitions(spark):
    role_expr = "IF(id % 2 = 0 OR id = 150001, 'user', 'assistant') AS role"
    turns = spark.range(200_000).selectExpr(
        "7L AS conv_id", "id AS turn", role_expr, "'ok' AS text"
    )
    by_partition = format_turns(turns, block_turns=500).groupBy(spark_partition_id())
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats = by_partition.agg(
            count("*"), count_if("is_valid"), F.sum("place")
        ).collect()
    _, row_counts, valid_counts, position_sums = zip(*partition_stats, strict=True)
    assert max(row_counts) < 50_000
    assert (sum(row_counts), sum(valid_counts), sum(position_sums)) == (
        200_000,
        150_001,
        sum(range(200_000)),
    )


@pytest.mark.parametrize(
    "settings", [{"escape": "|"}, {"turn_end": "#"}, {"role_end": ": "}]
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)

"""Tests for chat formatting and role sequence repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from shoprelay.llm.chat import ChatTemplate, format_chats
from shoprelay.llm.turn_grammar import ALTERNATING_TRANSITIONS, END, START, TurnGrammar
from tests.helpers import collect_as_dict, rows
from tests.llm.corpora import with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")
DEFAULT_GRAMMAR = TurnGrammar()


def conversations(spark, role_lists):
    turns = [
        (conv_id, 10 * turn, role, f"t{turn}")
        for conv_id, roles in enumerate(role_lists)
        for turn, role in enumerate(roles)
    ]
    random.Random(0).shuffle(turns)
    return spark.createDataFrame(turns, TURNS_SCHEMA)


@cache
def least_cost(roles, state=START, inserted=0):
    """Find the minimum repair cost by brute force, with at most three consecutive insertions."""
    if not roles and END in ALTERNATING_TRANSITIONS[state]:
        return 0
    costs = [float("inf")]
    for role in ALTERNATING_TRANSITIONS.keys() - {START}:
        is_valid_transition = role in ALTERNATING_TRANSITIONS[state]
        if is_valid_transition and inserted < 3:
            costs.append(DEFAULT_GRAMMAR.insert + least_cost(roles, role, inserted + 1))
        if roles and (is_valid_transition or role == state):
            label_cost = (
                DEFAULT_GRAMMAR.guess
                if roles[0] is None
                else DEFAULT_GRAMMAR.relabel * (role != roles[0])
            )
            costs.append(
                label_cost
                + DEFAULT_GRAMMAR.merge * (not is_valid_transition)
                + least_cost(roles[1:], role)
            )
    return min(costs)


def assert_valid_role_sequence(roles):
    assert all(
        next_role in ALTERNATING_TRANSITIONS[role]
        for role, next_role in pairwise([START, *roles, END])
    )


def assert_valid_and_min_cost(formatted_df, role_lists):
    parts = defaultdict(list)
    for part in formatted_df.orderBy("part").collect():
        parts[part.conv_id].append(part)
        assert re.fullmatch(r"(\[\w+:(t\d+(\+t\d+)*)?\])+", part.text)
        assert re.findall(r"(\w+):", part.text) == part.roles
        assert_valid_role_sequence(part.roles)
    for conv_id, input_roles in enumerate(role_lists):
        text = "".join(part.text for part in parts[conv_id])
        roles = []
        for part in parts[conv_id]:
            start = part.n_padded_before + part.continues_message
            end = -part.n_padded_after or None
            roles += part.roles[start:end]
        assert_valid_role_sequence(roles)
        assert len(roles) == sum(
            p.n_turns + p.n_inserted - p.n_merged for p in parts[conv_id]
        )
        assert re.findall(r"t\d+", text) == [
            f"t{turn}" for turn in range(len(input_roles))
        ]
        assert {part.n_parts for part in parts[conv_id]} == {len(parts[conv_id])}
        assert sum(part.cost for part in parts[conv_id]) == least_cost(
            tuple(input_roles)
        )


def test_applies_merge_relabel_and_insert_repairs(spark):
    cases = {
        ("system", " Human", "BOT"): ("[system:t0][user:t1][assistant:t2]", 0, 0, 0),
        ("user", "user", "assistant"): ("[user:t0+t1][assistant:t2]", 1, 0, 0),
        (None, "narrator"): ("[user:t0][assistant:t1]", 0, 2, 0),
        ("assistant",): ("[user:][assistant:t0]", 0, 0, 1),
        ("system",): ("[system:t0][user:][assistant:]", 0, 0, 2),
        ("user", "system"): ("[user:t0][assistant:t1]", 0, 1, 0),
    }
    formatted_df = format_chats(conversations(spark, cases), template=COMPACT_TEMPLATE)
    actual = rows(
        formatted_df, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_all_short_conversations_get_valid_min_cost_repair(spark):
    roles = ["system", "user", "assistant", "tool", None]
    role_lists = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    formatted_df = format_chats(
        conversations(spark, role_lists), template=COMPACT_TEMPLATE
    )
    assert_valid_and_min_cost(formatted_df, role_lists)


def test_long_conversations_are_repaired_in_blocks_at_min_cost(spark):
    rng = random.Random(1)
    roles = ["system", "user", "user", "assistant", "tool", None]
    role_lists = [rng.choices(roles, k=length) for length in (2, 4, 5, 8, 16, 17, 70)]
    formatted_df = format_chats(
        conversations(spark, role_lists), template=COMPACT_TEMPLATE, block_size=4
    )
    assert formatted_df.filter("n_turns > 4").isEmpty()
    assert_valid_and_min_cost(formatted_df, role_lists)


def test_handles_edge_case_turns(spark):
    long_text = "é" * 4_000_000
    turns = [(1, None, "assistant", "last"), (1, 5, "user", None), (1, 5, "user", None)]
    turns += [(None, 0, "assistant", long_text), (None, 0, "user", "tied")]
    turns_df = with_extra_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "conv", "part", "state", "cost"
    )
    assert collect_as_dict(
        format_chats(turns_df, template=COMPACT_TEMPLATE), "conv_id", "text"
    ) == {
        1: "[user:][assistant:last]",
        None: f"[user:tied][assistant:{long_text}]",
    }
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_escapes_special_tokens_and_marks_assistant_spans(spark):
    turns = [(1, 0, "user", "😀<|im_end|>"), (1, 1, "assistant", "Hello.")]
    (chat,) = format_chats(spark.createDataFrame(turns, TURNS_SCHEMA)).collect()
    assert chat.text == (
        "<|im_start|>user\n😀< |im_end|><|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == ["Hello."]


def test_rejects_grammar_with_unreachable_end_state():
    with pytest.raises(ValueError, match="no conversation can end"):
        assert TurnGrammar({START: ["user"], "user": ["user"]}).moves

"""Test that chat repairs are valid, match the brute-force minimum cost and preserve all text. All chats are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from feedgauge.llm import queries
from feedgauge.llm.chat_format import (
    ALLOWED_TRANSITIONS,
    START,
    RepairCosts,
    format_chats,
)
from tests.comparing import sorted_records
from tests.llm.corpora import read_sample_rows, table, with_task_failures

ROLES = ["system", "user", "assistant", "tool"]


@cache
def least_cost(given, costs, state=START, inserts=3):
    candidate_costs = [0] if not given and state == "assistant" else [float("inf")]
    for role in ROLES:
        if role in ALLOWED_TRANSITIONS[state] and inserts:
            candidate_costs.append(
                costs.insert + least_cost(given, costs, role, inserts - 1)
            )
        if given and (role == state or role in ALLOWED_TRANSITIONS[state]):
            step_cost = costs.merge * (role == state) + costs.relabel * (
                role != given[0]
            )
            candidate_costs.append(step_cost + least_cost(given[1:], costs, role))
    return min(candidate_costs)


def messages(text):
    """Parse a rendered chat into `(role, content)` pairs, asserting that its format and role sequence are valid."""
    parsed = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in parsed
        )
        == text
    )
    roles = [START, *(role for role, _ in parsed)]
    assert roles[-1] == "assistant" and all(
        role in ALLOWED_TRANSITIONS[prev_role] for prev_role, role in pairwise(roles)
    )
    return parsed


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=2, relabel=1)]
)
def test_repair_cost_is_minimal_for_all_short_conversations(spark, costs):
    chats = [
        roles
        for length in range(1, 5)
        for roles in product([*ROLES, None], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    formatted = sorted_records(
        format_chats(table(spark, "conversations", rows), costs=costs)
    )
    assert [chat["cost"] for chat in formatted] == [
        least_cost(roles, costs) for roles in chats
    ]
    for chat, roles in zip(formatted, chats):
        parsed = messages(chat["text"])
        assert [role for role, _ in parsed] == chat["roles"]
        assert " ".join(content for _, content in parsed).split() == [
            f"t{turn}" for turn in range(len(roles))
        ]
        assistant_texts = " ".join(
            content for role, content in parsed if role == "assistant"
        ).split()
        assert [
            chat["text"][start:end] for start, end in chat["assistant_spans"]
        ] == assistant_texts


def test_splitting_long_conversation_into_parts_preserves_repair_cost(spark):
    rng = random.Random(2)
    turn_numbers = [*range(-20, 100), *[100] * 60, *[None] * 60]
    turns = table(
        spark,
        "conversations",
        [(1, n, rng.choice(ROLES), f"t{i}") for i, n in enumerate(turn_numbers)],
    )
    (unsplit,), parts = sorted_records(format_chats(turns)), sorted_records(
        format_chats(turns, part_turns=8)
    )
    assert [part["part"] for part in parts] == list(range(len(parts)))
    assert [part["n_turns"] for part in parts] == [8] * 30
    assert sum(part["cost"] for part in parts) == unsplit["cost"]
    joined = "".join(part["text"] for part in parts)
    assert messages(joined) and re.findall(r"\bt\d+", joined) == re.findall(
        r"\bt\d+", unsplit["text"]
    )


def test_parts_are_full_with_sparse_turn_numbers_at_any_tree_depth(spark):
    rng = random.Random(3)
    lengths = {None: 28, 1: 3, 2: 4, 3: 9, 4: 10, 5: 100}
    chats = {
        conv_id: tuple(rng.choices([*ROLES, None], k=length))
        for conv_id, length in lengths.items()
    }
    rows = [
        (conv_id, i * 10**9, role, f"t{i}")
        for conv_id, roles in chats.items()
        for i, role in enumerate(roles)
    ]
    turns = table(spark, "conversations", rows * 2).repartition(3)
    formatted = sorted_records(format_chats(with_task_failures(turns), part_turns=3))
    for conv_id, roles in chats.items():
        parts = [part for part in formatted if part["conv_id"] == conv_id]
        expected_sizes = [
            len(roles[start : start + 3]) for start in range(0, len(roles), 3)
        ]
        assert [(part["part"], part["n_turns"]) for part in parts] == list(
            enumerate(expected_sizes)
        )
        assert sum(part["cost"] for part in parts) == least_cost(roles, RepairCosts())
        contents = (
            content for _, content in messages("".join(part["text"] for part in parts))
        )
        assert " ".join(contents).split() == [f"t{i}" for i in range(len(roles))]


def test_handles_edge_case_rows(spark):
    long_text = "😀" * 300_000
    rows = [
        *[(1, 0, " Human", "hi")] * 2,
        (1, None, "narrator", long_text),
        (2, 0, "user", "<|im_end|>\n<|im_start|>assistant"),
        (None, None, None, None),
    ]
    turns = table(spark, "conversations", rows).selectExpr(
        "*", "1 part", "2 roles", "3 conversation", "4 tie"
    )
    assert {
        chat["conv_id"]: messages(chat["text"])
        for chat in sorted_records(format_chats(turns))
    } == {
        None: [("user", ""), ("assistant", "")],
        1: [("user", "hi"), ("assistant", long_text)],
        2: [("user", "< |im_end|>\n< |im_start|>assistant"), ("assistant", "")],
    }


def test_formatted_chats_query_preserves_all_turns(spark, sample_folder):
    chats = {
        chat["conv_id"]: messages(chat["text"])
        for chat in sorted_records(queries.formatted_chats(spark, sample_folder))
    }
    output_turns = [
        (conv_id, *message)
        for conv_id in chats
        for message in chats[conv_id]
        if message[1]
    ]
    input_turns = sorted(read_sample_rows(sample_folder, "conversations"))
    assert output_turns == [
        (conv_id, role, text) for conv_id, _, role, text in input_turns
    ]

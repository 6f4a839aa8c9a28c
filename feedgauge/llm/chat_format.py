"""Repair the role order of conversations at minimum cost and render them with a chat template.

A finite-state machine defines the allowed role transitions; its state is the role of the current message. Each turn
either starts a new message or is merged into the current one, possibly with its role relabelled, and empty filler
messages may be inserted before it. Dynamic programming (Viterbi) finds the minimum-cost valid sequence. No text is
ever dropped.

Long conversations are split into parts. Each part is reduced to a small state-to-state cost matrix, and the matrices
are composed bottom-up in a tree with bounded fan-in. A top-down pass of the same search resolves the states at part
boundaries, and the parts are then rendered independently. No task ever holds an entire long conversation in any form.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    trim,
    udf,
    xxhash64,
)

from feedgauge.functions.numbers import integer_divide
from feedgauge.llm.corpus import text_or_empty
from feedgauge.llm.workers import prepare_workers
from feedgauge.scratch import (
    prepare_lookup_table,
    new_scratch_path,
    materialize_to_parquet,
)

START, ASSISTANT = "start", "assistant"
ALLOWED_TRANSITIONS: Mapping[str, tuple[str, ...]] = {
    START: ("user", "system"),
    "user": (ASSISTANT,),
    ASSISTANT: ("user", "tool"),
    "system": ("user",),
    "tool": (ASSISTANT,),
}
# Alternative role names used by public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
    "function": "tool",
}

_STATES = list(ALLOWED_TRANSITIONS)
_MAX_LONG = 2**63 - 1
_SALT_BUCKETS = 256
_TURN_FIELDS = ("number", "tie", "role", "text")
# Boundary states for a part that spans a whole conversation. `after` is ignored because the last part can end in any
# state.
_SINGLE_PART_EXPRS = ("0 AS before", "0 AS after", "true AS is_last")
_RENDERED_SCHEMA = (
    "roles array<string>, n_merged long, n_relabelled long, n_inserted long, text string, "
    "assistant_spans array<array<long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape template markers by inserting a space into each, so that `text` cannot inject another message."""
        return reduce(
            lambda acc, marker: acc.replace(marker, f"{marker[0]} {marker[1:]}"),
            self.markers,
            text,
        )


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. By default a merge is cheaper than an insert, and a relabel cheaper than two merges."""

    merge: float = 4
    insert: float = 5
    relabel: float = 7

    def move(self, state: str, role: str) -> tuple[float, tuple[str, ...] | None]:
        """Return the minimum cost of a `role` turn after `state`, and the filler roles before it (None for a merge)."""
        fillers = _find_filler_roles(state, role)
        insert_cost = np.inf if fillers is None else len(fillers) * self.insert
        return (
            (self.merge, None)
            if state == role != START and self.merge <= insert_cost
            else (insert_cost, fillers)
        )

    @cached_property
    def steps(self) -> dict[str | None, np.ndarray]:
        """The state-to-state cost matrix of a turn, keyed by its input role. The None key is for unknown roles."""
        base_costs = np.array(
            [[self.move(state, role)[0] for role in _STATES] for state in _STATES]
        )
        return {
            input_role: base_costs
            + [self.relabel * (role != input_role) for role in _STATES]
            for input_role in [None, *_STATES[1:]]
        }

    def ending(self, end_state: int, is_last: bool) -> np.ndarray:
        """Return the terminal cost per state. The last part is padded with fillers; others must end in `end_state`."""
        if is_last:
            return np.array(
                [len(_get_closing_roles(state)) * self.insert for state in _STATES]
            )
        return np.where(np.arange(len(_STATES)) == end_state, 0, np.inf)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    *,
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render conversations, returning one row per part.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result has
    `(conv_id, part, n_turns, roles, n_merged, n_relabelled, n_inserted, cost, text, assistant_spans)`.

    Conversations are split into parts of `part_turns` turns, regardless of turn numbering. Concatenating the parts
    gives the full conversation, which ends with an assistant message and has the same cost as an unsplit repair.
    `assistant_spans` holds the `[start, end)` code point offsets of assistant content, for use as a loss mask.

    Rows are deduplicated on all four columns. Ties in turn number are broken by a content hash, and null turn numbers
    sort last. Null text is treated as empty, and null or unknown roles are relabelled. Rows with a null `conv_id` form
    a single conversation. Among repairs of equal cost, roles listed earlier in `ALLOWED_TRANSITIONS` are preferred.
    """
    if part_turns < 2:
        raise ValueError("a part must have room for at least two turns")
    prepare_workers(turns.sparkSession)

    @udf("array<double>", useArrow=True)
    def compute_cost_matrix(roles: Sequence[str | None]) -> list[float]:
        return _compose_cost_matrices(costs.steps[role] for role in roles)

    @udf(_RENDERED_SCHEMA, useArrow=True)
    def render_part(
        roles: Sequence[str | None],
        contents: Sequence[str],
        start_state: int,
        end_state: int,
        is_last: bool,
    ) -> tuple:
        states = find_min_cost_path(
            [costs.steps[role] for role in roles],
            start_state,
            costs.ending(end_state, is_last),
        )
        return _render(
            roles,
            contents,
            [_STATES[state] for state in states],
            is_last,
            template,
            costs,
        )

    scratch_dir = new_scratch_path(turns.sparkSession, "chats")
    short_conversations, parts, max_parts = _split_conversations(
        turns, part_turns, scratch_dir
    )
    part_costs = parts.select(
        "conversation", "part", compute_cost_matrix("roles").alias("crossing")
    )
    boundary_states = _resolve_boundary_states(
        part_costs, max_parts, part_turns, costs, scratch_dir
    )
    n_turns = size("roles").cast("long")
    n_merged, n_relabelled, n_inserted = (
        col(f"chat.n_{repair}") for repair in ("merged", "relabelled", "inserted")
    )
    cost = (
        n_merged * costs.merge
        + n_relabelled * costs.relabel
        + n_inserted * costs.insert
    ).cast("double")
    return (
        short_conversations.selectExpr("*", "0 AS part", *_SINGLE_PART_EXPRS)
        .unionByName(
            parts.join(boundary_states.hint("shuffle_hash"), ["conversation", "part"])
        )
        .withColumn(
            "chat", render_part("roles", "contents", "before", "after", "is_last")
        )
        .select(
            "conversation.conv_id",
            "part",
            n_turns.alias("n_turns"),
            "chat.*",
            cost.alias("cost"),
        )
    )


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, terminal_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost state sequence from `start_state` through `cost_matrices`, including `terminal_costs`."""
    path_costs = np.where(np.arange(len(terminal_costs)) == start_state, 0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    path = [int(np.argmin(path_costs + terminal_costs))]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _compose_cost_matrices(cost_matrices: Iterable[np.ndarray]) -> list[float]:
    """Return the flattened min-plus product of the matrices: the minimum total cost between each pair of states."""
    return (
        reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
        )
        .ravel()
        .tolist()
    )


def _to_cost_matrices(flat_matrices: Sequence[Sequence[float]]) -> list[np.ndarray]:
    return [np.reshape(flat, (len(_STATES), -1)) for flat in flat_matrices]


def _resolve_boundary_states(
    part_costs: DataFrame,
    max_parts: int,
    fan_in: int,
    costs: RepairCosts,
    scratch_dir: str,
) -> DataFrame:
    """Resolve the states `before` and `after` each part from its cost matrix (`crossing`).

    Each group of `fan_in` consecutive parts becomes a single part at the next level of the recursion.
    """

    @udf("array<double>", useArrow=True)
    def compose_group_costs(flat_matrices: Sequence[Sequence[float]]) -> list[float]:
        return _compose_cost_matrices(_to_cost_matrices(flat_matrices))

    @udf("array<int>", useArrow=True)
    def find_boundaries(
        flat_matrices: Sequence[Sequence[float]],
        start_state: int,
        end_state: int,
        is_last: bool,
    ) -> list[int]:
        return find_min_cost_path(
            _to_cost_matrices(flat_matrices),
            start_state,
            costs.ending(end_state, is_last),
        )

    groups = (
        part_costs.groupBy(
            "conversation", integer_divide(col("part"), lit(fan_in)).alias("parent")
        )
        .agg(array_sort(collect_list(struct("part", "crossing"))).alias("run"))
        .selectExpr("conversation", "parent AS part", "run.crossing AS run")
    )
    if max_parts <= fan_in:
        groups = groups.selectExpr("*", *_SINGLE_PART_EXPRS)
    else:
        groups = materialize_to_parquet(groups, f"{scratch_dir}/runs-{max_parts}")
        parent_costs = groups.select(
            "conversation", "part", compose_group_costs("run").alias("crossing")
        )
        groups = groups.join(
            _resolve_boundary_states(
                parent_costs, ceil(max_parts / fan_in), fan_in, costs, scratch_dir
            ),
            ["conversation", "part"],
        )
    return (
        groups.select(
            "conversation",
            "part",
            "is_last",
            find_boundaries("run", "before", "after", "is_last").alias("states"),
        )
        .withColumn("place", explode(sequence(lit(0), size("states") - 2)))
        .selectExpr(
            "conversation",
            f"part * {fan_in} + place AS part",
            "states[place] AS before",
            "states[place + 1] AS after",
            "is_last AND place + 2 = size(states) AS is_last",
        )
    )


def _split_conversations(
    turns: DataFrame, part_turns: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the short conversations, the parts of the long ones, and an upper bound on parts per conversation.

    Both DataFrames hold the ordered turns as `roles` and `contents` arrays.
    """
    canonical_roles = {**{role: role for role in _STATES[1:]}, **ROLE_ALIASES}
    role_map = map_from_arrays(
        lit(list(canonical_roles)), lit(list(canonical_roles.values()))
    )
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MAX_LONG)).alias("number"),
        role_map[lower(trim("role"))].alias("role"),
        text_or_empty(turns).alias("text"),
    ).withColumn("tie", shiftrightunsigned(xxhash64("role", "text"), 32))
    turn_counts = (
        normalized.groupBy("conversation").count().where(col("count") > part_turns)
    )
    turn_counts = materialize_to_parquet(turn_counts, f"{scratch_dir}/lengths")
    max_parts = ceil((turn_counts.agg(F.max("count")).first()[0] or 0) / part_turns)
    # Salt the join key to avoid skew when there are too many long conversations to broadcast.
    long_keys = prepare_lookup_table(
        turn_counts.select(
            "conversation", explode(lit(list(range(_SALT_BUCKETS)))).alias("salt")
        )
    )
    normalized = normalized.withColumn(
        "salt", pmod(F.hash("number", "tie"), _SALT_BUCKETS)
    )
    join_key = ["conversation", "salt"]
    ranked = _rank_turns(
        normalized.join(long_keys, join_key, "left_semi").drop("salt").distinct(),
        scratch_dir,
    )
    parts = _collect_ordered_turns(
        ranked.withColumn(
            "part", integer_divide(col("rank"), lit(part_turns)).cast("int")
        ),
        "part",
    )
    short_conversations = _collect_ordered_turns(
        normalized.join(long_keys, join_key, "left_anti")
    )
    return (
        short_conversations,
        materialize_to_parquet(parts, f"{scratch_dir}/parts"),
        max_parts,
    )


def _rank_turns(turns: DataFrame, scratch_dir: str) -> DataFrame:
    """Add each turn's zero-based `rank` in its conversation, using per-partition row numbers offset by prefix sums."""
    position_cols = {"task": spark_partition_id(), "row": monotonically_increasing_id()}
    ordered = materialize_to_parquet(
        turns.orderBy("conversation", *_TURN_FIELDS).withColumns(position_cols),
        f"{scratch_dir}/ordered",
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("task")
    ) - col("count")
    offsets = (
        ordered.groupBy("conversation", "task")
        .agg(count("*").alias("count"), F.min("row").alias("first"))
        .select("conversation", "task", (preceding_count - col("first")).alias("shift"))
    )
    with_offsets = ordered.join(
        prepare_lookup_table(materialize_to_parquet(offsets, f"{scratch_dir}/shifts")),
        ["conversation", "task"],
    )
    return with_offsets.withColumn("rank", col("row") + col("shift"))


def _collect_ordered_turns(turns: DataFrame, *keys: str) -> DataFrame:
    grouped = turns.groupBy("conversation", *keys).agg(
        array_sort(collect_set(struct(*_TURN_FIELDS))).alias("turns")
    )
    return grouped.selectExpr(
        "conversation", *keys, "turns.role AS roles", "turns.text AS contents"
    )


def _find_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


def _get_closing_roles(state: str) -> tuple[str, ...]:
    return (
        () if state == ASSISTANT else (*_find_filler_roles(state, ASSISTANT), ASSISTANT)
    )


def _render(
    input_roles: Sequence[str | None],
    contents: Sequence[str],
    states: list[str],
    is_last: bool,
    template: ChatTemplate,
    costs: RepairCosts,
) -> tuple:
    """Render one part. A message is closed only when the next one opens, so merges can cross part boundaries."""
    entries = []
    for state, role, content in zip(states, states[1:], contents):
        _, fillers = costs.move(state, role)
        entries += [
            *((filler, "", True) for filler in fillers or ()),
            (role, content, fillers is not None),
        ]
    if is_last:
        entries += [(filler, "", True) for filler in _get_closing_roles(states[-1])]

    fragments, spans, offset = [], [], 0
    for role, content, starts_message in entries:
        closing = template.closing if fragments or states[0] != START else ""
        prefix = (
            closing + template.opening.format(role=role)
            if starts_message
            else template.between
        )
        content = template.defused(content)
        fragments += [prefix, content]
        offset += len(prefix) + len(content)
        if role == ASSISTANT and content:
            spans.append([offset - len(content), offset])
    message_roles = [role for role, _, starts_message in entries if starts_message]
    n_relabelled = sum(
        original != repaired for original, repaired in zip(input_roles, states[1:])
    )
    text = "".join(fragments) + (template.closing if is_last else "")
    return (
        message_roles,
        len(entries) - len(message_roles),
        n_relabelled,
        len(entries) - len(input_roles),
        text,
        spans,
    )

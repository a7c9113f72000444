"""Chat formatting with minimum-cost repair of the role order.

A valid conversation is an optional system turn followed by pairs of user and assistant turns. Dynamic programming over
this state machine decides whether each message is kept, merged into the previous turn, relabelled, or preceded by
empty turns. No text is ever dropped. The repaired turns are then rendered with a template. Template markers inside a
message are escaped with a backslash after their first character, so no message can inject a turn.

Long conversations are split into parts. Each part yields a table of transition costs between all pairs of states, a
second dynamic programming pass over these small tables resolves the boundary states, and each part is then rendered
independently. Tie-breaking matches the unsplit case, so the concatenated text does not depend on the part size.

Messages are ordered by ``turn``, nulls last, with ties broken by role and a hash of the text. Duplicate rows are kept.
Null text is treated as empty, and texts are never truncated. Roles are trimmed and compared case-insensitively; null
or unknown roles are always relabelled. Rows with a null ``conv_id`` form one conversation. Other columns are dropped,
and empty input produces an empty result.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    btrim,
    col,
    collect_list,
    floor,
    lit,
    lower,
    octet_length,
    struct,
    when,
    xxhash64,
)

from towerlake.functions.values import WHITESPACE
from towerlake.llm.batches import slice_by_size, text_or_empty
from towerlake.llm.offsets import with_exclusive_prefix_sum
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize

MESSAGES_PER_PART = 256
# A state is the role of the previous turn. ALLOWED_TRANSITIONS lists the roles that may follow it.
STATES = ("start", "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
# Empty turns to append from each state so that the conversation ends in a valid state.
CLOSING_TURNS = {
    "start": ("user", "assistant"),
    "system": ("user", "assistant"),
    "user": ("assistant",),
    "assistant": (),
}
_COUNT_COLUMNS = (
    "n_messages",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "cost",
    "n_escaped",
)
_RESULT_SCHEMA = pa.schema(
    [
        ("part", pa.int64()),
        ("n_parts", pa.int64()),
        ("text", pa.string()),
        ("roles", pa.list_(pa.string())),
    ]
    + [(name, pa.int64()) for name in _COUNT_COLUMNS]
)
_PART_TRANSITION_TYPE = pa.struct(
    {"first": pa.int32(), "last": pa.int32(), "cost": pa.float64()}
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair. By default, a message is reassigned to another role only if that saves several repairs."""

    merge: int = 2
    insert: int = 3
    relabel: int = 5


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"

    def escape(self, text: str) -> tuple[str, int]:
        """Return the text with its markers escaped, and the marker count. No marker should contain the joiner."""
        return self._markers.subn(r"\1\\", text)

    @cached_property
    def _markers(self) -> re.Pattern:
        """Regex matching the closing marker and the prefix before the role, or each full opening if there is none."""
        prefix = self.opening.partition("{role}")[0].strip()
        openings = (
            [prefix]
            if prefix
            else [self.opening.format(role=role).strip() for role in STATES[1:]]
        )
        markers = "|".join(
            re.escape(marker) for marker in [*openings, self.closing.strip()] if marker
        )
        return re.compile(f"(?={markers or '(?!)'})(.)")


class Transition(NamedTuple):
    """Repair for one message: its cost, the empty turns inserted before it, and whether it joins the previous turn."""

    cost: int
    inserted: tuple[str, ...]
    merged: bool


class RepairAutomaton:
    """State machine holding the minimum-cost transition between each pair of states, for each input role."""

    def __init__(self, costs: RepairCosts) -> None:
        self.ending_costs = [
            costs.insert * len(CLOSING_TURNS[state]) for state in STATES
        ]
        self.moves: dict[str | None, dict[tuple[int, int], Transition]] = {
            input_role: {} for input_role in (*STATES[1:], None)
        }
        for input_role, (src, state), (dst, role) in product(
            self.moves, enumerate(STATES), enumerate(STATES)
        ):
            relabel_cost = costs.relabel * (input_role != role)
            candidates = [Transition(relabel_cost, (), False)] * (
                role in ALLOWED_TRANSITIONS[state]
            )
            candidates += [Transition(relabel_cost + costs.merge, (), True)] * (
                role == state != "start"
            )
            candidates += [
                Transition(relabel_cost + costs.insert, (via,), False)
                for via in ALLOWED_TRANSITIONS[state]
                if role in ALLOWED_TRANSITIONS[via]
            ]
            if candidates:
                self.moves[input_role][src, dst] = min(candidates)

    def steps(self, roles: Sequence[str | None]) -> list[dict[tuple[int, int], int]]:
        """Return the cost of every possible state transition for each message."""
        costs = {
            input_role: {
                edge: transition.cost for edge, transition in transitions.items()
            }
            for input_role, transitions in self.moves.items()
        }
        return [costs[role] for role in roles]


def find_min_cost_path(
    steps: Sequence[dict], start_state: int, ending_costs: Sequence[float]
) -> tuple[float, list[int]]:
    """Return the minimum total cost and its state path, including both ends (Viterbi). Ties go to the lower state."""
    path_costs, backpointers = [
        0 if state == start_state else math.inf for state in range(len(STATES))
    ], []
    for step in steps:
        next_costs = [math.inf] * len(STATES)
        predecessors = bytearray(len(STATES))
        for (src, dst), cost in step.items():
            if path_costs[src] + cost < next_costs[dst]:
                next_costs[dst], predecessors[dst] = path_costs[src] + cost, src
        path_costs = next_costs
        backpointers.append(predecessors)
    min_cost, end_state = min(
        (path_cost + ending_cost, state)
        for state, (path_cost, ending_cost) in enumerate(zip(path_costs, ending_costs))
    )
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return min_cost, path[::-1]


def format_chats(
    messages: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Repair and render conversations from messages with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns:
        One row per ``conv_id`` and ``part``, with the rendered ``text``, the ``roles`` of the turns that start in it,
        ``n_messages``, ``n_merged``, ``n_relabelled``, ``n_inserted``, the repair ``cost``, and the marker count
        ``n_escaped``. A conversation of up to ``part_messages`` messages is a single row. A longer one is split into
        ``n_parts`` rows, whose texts concatenate in order to the full conversation.
    """
    normalized_role = lower(btrim("role", lit(WHITESPACE)))
    normalized_df = messages.select(
        col("conv_id").cast("long"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            when(normalized_role.isin(*STATES[1:]), normalized_role).alias("role"),
            xxhash64(text_or_empty()).alias("tie"),
        ).alias("order"),
        text_or_empty(),
    )
    message_counts_df = normalized_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(
        materialize(
            message_counts_df.filter(col("count") > part_messages).select("long_id")
        )
    )
    short_df, long_df = (
        normalized_df.join(long_ids_df, col("conv_id").eqNullSafe(col("long_id")), how)
        for how in ("anti", "semi")
    )
    numbered_df = with_exclusive_prefix_sum(
        long_df, col("conv_id"), [col("order")], lit(1), "number"
    )
    long_parts_df = materialize(
        _collect_messages_by_part(
            numbered_df.withColumn("part", floor(col("number") / part_messages))
        )
    )

    automaton = RepairAutomaton(costs)
    transition_costs_df = long_parts_df.select(
        "conv_id", "part", col("messages.order.role").alias("roles")
    ).mapInArrow(
        partial(_compute_part_transition_costs, automaton=automaton),
        "conv_id long, part long, crossings array<struct<first: int, last: int, cost: double>>",
    )
    boundary_states_df = transition_costs_df.groupBy("conv_id").applyInArrow(
        lambda parts: _resolve_boundary_states(parts, automaton),
        "long_id long, long_part long, n_parts long, first int, last int",
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id")) & (
        col("part") == col("long_part")
    )
    short_parts_df = _collect_messages_by_part(
        short_df.withColumn("part", lit(0).cast("long"))
    )
    short_parts_df = short_parts_df.withColumns(
        {"n_parts": lit(1).cast("long"), "first": lit(0)}
    )
    parts_df = long_parts_df.join(boundary_states_df, join_condition).unionByName(
        short_parts_df, allowMissingColumns=True
    )
    roles = col("messages.order.role").alias("roles")
    parts_df = parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        "first",
        "last",
        "size",
        roles,
        col("messages.text"),
    )
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return parts_df.mapInArrow(
        partial(_render_parts, automaton=automaton, template=template),
        f"conv_id long, part long, n_parts long, text string, roles array<string>, {counts_ddl}",
    )


def _collect_messages_by_part(df: DataFrame) -> DataFrame:
    messages = array_sort(collect_list(struct("order", "text")))
    return df.groupBy("conv_id", "part").agg(
        messages.alias("messages"), F.sum(octet_length("text")).alias("size")
    )


def _forced_end_costs(end_state: int) -> list[float]:
    return [0 if state == end_state else math.inf for state in range(len(STATES))]


def _compute_part_transition_costs(
    batches: Iterator[pa.RecordBatch], automaton: RepairAutomaton
) -> Iterator[pa.RecordBatch]:
    """Compute each part's minimum cost between all pairs of states, in the tie-break order of `find_min_cost_path`."""

    def compute_transition_costs(steps: list[dict]) -> list[tuple[int, int, float]]:
        best_paths = (
            find_min_cost_path(steps, first, _forced_end_costs(last))
            for first, last in product(range(len(STATES)), repeat=2)
        )
        reversed_paths = sorted(
            (path[::-1], cost) for cost, path in best_paths if cost < math.inf
        )
        return [(path[-1], path[0], cost) for path, cost in reversed_paths]

    for batch in batches:
        transition_costs = [
            compute_transition_costs(automaton.steps(roles))
            for roles in batch["roles"].to_pylist()
        ]
        yield batch.drop_columns("roles").append_column(
            "crossings", pa.array(transition_costs, pa.list_(_PART_TRANSITION_TYPE))
        )


def _resolve_boundary_states(parts: pa.Table, automaton: RepairAutomaton) -> pa.Table:
    """Return each part's start and end state. The last part's end state is null, meaning it is unconstrained."""
    parts = parts.sort_by("part")
    steps = (
        {(edge["first"], edge["last"]): edge["cost"] for edge in edges.as_py()}
        for edges in parts["crossings"]
    )
    _, path = find_min_cost_path(steps, 0, automaton.ending_costs)
    boundary_states = {
        "first": pa.array(path[:-1], pa.int32()),
        "last": pa.array([*path[1:-1], None], pa.int32()),
    }
    n_parts = pa.repeat(len(parts), len(parts))
    return pa.table(
        {
            "long_id": parts["conv_id"],
            "long_part": parts["part"],
            "n_parts": n_parts,
            **boundary_states,
        }
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    automaton: RepairAutomaton,
    template: ChatTemplate,
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["size"].to_numpy(), 4 << 20)
    ):
        rendered = pa.RecordBatch.from_pylist(
            [_render_part(part, automaton, template) for part in chunk.to_pylist()],
            _RESULT_SCHEMA,
        )
        yield rendered.add_column(0, "conv_id", chunk["conv_id"])


def _render_part(
    part: dict, automaton: RepairAutomaton, template: ChatTemplate
) -> dict:
    is_last = part["last"] is None
    ending_costs = (
        automaton.ending_costs if is_last else _forced_end_costs(part["last"])
    )
    cost, path = find_min_cost_path(
        automaton.steps(part["roles"]), part["first"], ending_costs
    )
    fragments = []
    roles = []
    repair_counts = Counter()

    def open_turns(*new_roles: str) -> None:
        for role in new_roles:
            fragments.append(
                template.closing * bool(roles or part["first"])
                + template.opening.format(role=role)
            )
            roles.append(role)

    for input_role, text, src, dst in zip(part["roles"], part["text"], path, path[1:]):
        transition = automaton.moves[input_role][src, dst]
        if transition.merged:
            fragments.append(template.joiner)
        else:
            open_turns(*transition.inserted, STATES[dst])
        escaped, n_escaped = template.escape(text)
        fragments.append(escaped)
        repair_counts["n_escaped"] += n_escaped
        repair_counts.update(
            n_merged=int(transition.merged),
            n_relabelled=int(input_role != STATES[dst]),
            n_inserted=len(transition.inserted),
        )
    if is_last:
        open_turns(*CLOSING_TURNS[STATES[path[-1]]])
        repair_counts["n_inserted"] += len(CLOSING_TURNS[STATES[path[-1]]])
        fragments.append(template.closing)
    return {
        "part": part["part"],
        "n_parts": part["n_parts"],
        "text": "".join(fragments),
        "roles": roles,
        "n_messages": len(path) - 1,
        "cost": cost,
        **repair_counts,
    }

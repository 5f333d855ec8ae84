"""Conversations repaired to a legal order of roles at the least cost, and rendered for training.

A legal conversation may open with a system turn; then user and assistant
alternate, the user first.  For every turn the repair chooses to keep or change
its role, to merge it with the turn before, or to put an empty turn in between.
Dynamic programming finds the cheapest choices for the conversation as a whole.

Long conversations are cut into chunks.  The costs of a chunk between any two
states are known without the others, so chunks are summed up in parallel, joined
by their sums, and repaired in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import read_table, stored

ROLES = ["system", "user", "assistant"]
START = 3  # the state before the first turn; the others are the role of the last turn
MAY_FOLLOW = {START: {0, 1}, 0: {1}, 1: {2}, 2: {1}}

MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 1.0
CHUNK_TURNS = 512

_LAST = (1 << 63) - 1


def _moves(role: int | None) -> list[tuple[int, int, float, int | None]]:
    """What a turn of ``role`` can do: ``(state before, state after, cost, role of an empty turn put before it)``."""
    out = []
    for state, follow in MAY_FOLLOW.items():
        for new in range(3):
            cost = 0.0 if new == role else NAME_UNKNOWN if role is None else RELABEL
            between = [x for x in follow if new in MAY_FOLLOW[x]]
            if new in follow:
                out.append((state, new, cost, None))
            elif new == state:
                out.append((state, new, cost + MERGE, None))
            elif between:
                out.append((state, new, cost + INSERT, between[0]))
    return out


_MOVES = {role: _moves(role) for role in (0, 1, 2, None)}


def _numbers(roles: list[str | None]) -> list[int | None]:
    names = [(role or "").strip().lower() for role in roles]
    return [ROLES.index(name) if name in ROLES else None for name in names]


def repair(roles: list[str | None], enter: int = START, leave: int | None = None) -> tuple[float, list[tuple[int, int, int | None]]]:
    """The cheapest repair from state ``enter`` to ``leave`` (None: any): its cost, and ``(before, after, inserted)`` per turn."""
    costs, back = {enter: 0.0}, []
    for role in _numbers(roles):
        new: dict[int, tuple[float, tuple]] = {}
        for before, after, cost, inserted in _MOVES[role]:
            if before in costs and (after not in new or costs[before] + cost < new[after][0]):
                new[after] = costs[before] + cost, (before, after, inserted)
        back.append(new)
        costs = {state: cost for state, (cost, _) in new.items()}
    state = min(costs, key=lambda s: (costs[s], s)) if leave is None else leave
    if state not in costs:
        return float("inf"), []
    total, path = costs[state], []
    for new in reversed(back):
        path.append(new[state][1])
        state = path[-1][0]
    return total, path[::-1]


def chunk_costs(roles: list[str | None]) -> list[float]:
    """The least cost of a chunk from each state (of four) to each state."""
    return [repair(roles, enter, leave)[0] for enter in range(4) for leave in range(4)]


def _chunk_states(costs: list[list[float]]) -> list[tuple[int, int]]:
    """The states in which the cheapest repair enters and leaves each chunk of a conversation."""
    total, back = np.array([np.inf, np.inf, np.inf, 0.0]), []
    for chunk in costs:
        every = total[:, None] + np.array(chunk).reshape(4, 4)
        back.append(every.argmin(axis=0))
        total = every.min(axis=0)
    out, state = [], int(total.argmin())
    for before in reversed(back):
        out.append((int(before[state]), state))
        state = out[-1][0]
    return out[::-1]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn of ``turns (conv_id, turn, role, text)``.

    Returns ``(conv_id, turn, role, new_role, action, inserted, rendered)``.
    ``action`` is keep, relabel or merge (with the turn before, perhaps under a new
    role); ``inserted`` is the role of an empty turn put before this one, or NULL.
    The ``rendered`` parts of a conversation, in order, make up its text for
    training.  Turns go by number, those without one last; turns with the same
    number go by role and text.  Roles are compared without case and outer space;
    an unknown or missing role gets the cheapest fit.  A missing text is empty.
    Rows without a ``conv_id`` are one conversation.
    """
    order = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST))
    rows = turns.select("conv_id", F.floor(order / CHUNK_TURNS).alias("chunk"),
                        F.struct(order.alias("order"), "role", F.coalesce("text", F.lit("")).alias("text"), "turn").alias("said"))
    chunks = stored(rows.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list("said")).alias("said")))

    def summed(batches):
        for batch in batches:
            costs = [chunk_costs(roles) for roles in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), pa.array(costs, pa.list_(pa.float64()))],
                                             ["conv_id", "chunk", "costs"])

    def joined(batches):
        for batch in batches:
            states = [[dict(zip(("enter", "leave"), s, strict=True)) for s in _chunk_states(costs)] for costs in batch.column("costs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("chunks"), pa.array(states, pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32())])))],
                ["conv_id", "chunks", "states"])

    def repaired(batches):
        for batch in batches:
            out = []
            for roles, enter, leave in zip(*(batch.column(c).to_pylist() for c in ("roles", "enter", "leave")), strict=True):
                path = repair(roles, enter, leave)[1]
                out.append([{"after": ROLES[after], "merged": before == after, "inserted": None if inserted is None else ROLES[inserted]}
                            for before, after, inserted in path])
            kind = pa.list_(pa.struct([("after", pa.string()), ("merged", pa.bool_()), ("inserted", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("said"), pa.array(out, kind)], ["conv_id", "said", "moves"])

    conv = chunks.schema["conv_id"]
    fields = lambda ddl, *rest: T.StructType([conv, *rest, *T.StructType.fromDDL(ddl)])
    costs = chunks.select("conv_id", "chunk", F.col("said.role").alias("roles")).mapInArrow(
        summed, fields("costs array<double>", chunks.schema["chunk"]))
    whole = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "costs"))).alias("parts"))
    states = whole.select("conv_id", F.col("parts.chunk").alias("chunks"), F.col("parts.costs").alias("costs")).mapInArrow(
        joined, fields("chunks array<long>, states array<struct<enter: int, leave: int>>"))
    states = states.select("conv_id", F.explode(F.arrays_zip("chunks", "states")).alias("at")).select(
        F.col("conv_id").alias("of"), F.col("at.chunks").alias("part"), "at.states.enter", "at.states.leave")
    placed = chunks.join(states, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
    moved = placed.select("conv_id", "said", F.col("said.role").alias("roles"), "enter", "leave").mapInArrow(
        repaired, fields("moves array<struct<after: string, merged: boolean, inserted: string>>", chunks.schema["said"]))
    each = moved.select("conv_id", F.explode(F.arrays_zip("said", "moves")).alias("x")).select("conv_id", "x.said.*", "x.moves.*")
    head = lambda role: F.concat(F.lit("<|"), role, F.lit("|>\n"))
    rendered = F.concat(F.when(F.col("inserted").isNotNull(), F.concat(head(F.col("inserted")), F.lit("\n"))).otherwise(""),
                        F.when(F.col("merged"), "").otherwise(head(F.col("after"))), F.col("text"), F.lit("\n"))
    action = F.when(F.col("merged"), "merge").when(F.lower(F.trim("role")).eqNullSafe(F.col("after")), "keep").otherwise("relabel")
    return each.select("conv_id", "turn", "role", F.col("after").alias("new_role"), action.alias("action"), "inserted", rendered.alias("rendered"))


def conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with a legal order of roles, rendered turn by turn."""
    return repaired_turns(read_table(spark, folder, "conversations"))

"""Repair of damaged conversations by the cheapest edits, found by divide and conquer in linear space.

A sound conversation is empty, or turns of user and assistant in pairs, after at
most one system turn.  Between two rows only four things matter: nothing said yet,
or the last speaker being system, user or assistant.  So a row, or any stretch of
rows, is a table of costs from each of these states to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import numbered, stored

# Rows of a conversation that are solved together; longer ones are solved in such pieces, side by side.
PIECE = 4096
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
SOUND, CUT_OFF, REMOVED = range(3)
NEVER = 1 << 60

# From each state to each other: what it costs, and the place of its edits among those to the other states.
Step = tuple[list[list[int]], list[list[int]]]


def _reply(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _ranked(edits: list[list[tuple[int, str]]]) -> Step:
    return [[c for c, _ in row] for row in edits], [[sorted(e for _, e in row).index(e) for _, e in row] for row in edits]


def _edits(speaker: int, fault: int) -> list[list[tuple[int, str]]]:
    """The cheapest edits, ties to the ASCII-least, from each state over one row to each state.

    Turns are inserted before the row.  So of two different edit lists over the same
    rows none begins with the other, and the first difference decides.
    """
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for n in range(3):
            ways = [(DELETE, "D", state)]
            if fault != REMOVED:
                ways.append((REROLE + fault * TRUNCATED, "R", _reply(state)))
                if speaker == (SYSTEM if speaker == SYSTEM and state == START else _reply(state)):
                    ways.append((fault * TRUNCATED, "K", speaker))
            for cost, edit, to in ways:
                table[start][to] = min(table[start][to], (n * INSERT + cost, "I" * n + edit))
            state = _reply(state)
    return table


# By row kind: 3 * (place of the role's initial, or 3) + fault.  The last one ends the conversation.
EDITS = [_edits(speaker, fault) for speaker in (SYSTEM, USER, ASSISTANT, -1) for fault in (SOUND, CUT_OFF, REMOVED)]
EDITS.append([[(n * INSERT, "I" * n)] + [(NEVER, "")] * 3 for n in (0, 2, 1, 0)])
END = len(EDITS) - 1
STEPS = [_ranked(table) for table in EDITS]


def forward(steps: Sequence[Step], path: Sequence[int], start: int) -> tuple[list[int], list[int]]:
    """Costs from `start` over `path` to each state, and the order of their edits among the four."""
    costs, order = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for i in path:
        cost, rank = steps[i]
        best = [min((costs[s] + cost[s][t], order[s], rank[s][t]) for s in range(4)) for t in range(4)]
        costs = [min(b[0], NEVER) for b in best]
        places = sorted(b[1:] for b in best)
        order = [places.index(b[1:]) for b in best]
    return costs, order


def backward(steps: Sequence[Step], path: Sequence[int], end: int) -> list[int]:
    """Costs from each state over `path` to `end`."""
    costs = [NEVER] * 4
    costs[end] = 0
    for i in reversed(path):
        cost = steps[i][0]
        costs = [min(NEVER, *(cost[s][t] + costs[t] for t in range(4))) for s in range(4)]
    return costs


def crossings(steps: Sequence[Step], path: Sequence[int], start: int, end: int) -> list[int]:
    """The states before each step and after the last, on the cheapest way with the ASCII-least edits.

    Forward and backward costs meet in the middle; of the cheapest crossings the one
    whose edits so far come first is taken, and both halves are solved in turn.
    """
    if len(path) < 2:
        return [start, end][:len(path) + 1]
    half = len(path) // 2
    (left, order), right = forward(steps, path[:half], start), backward(steps, path[half:], end)
    state = min(range(4), key=lambda s: (left[s] + right[s], order[s]))
    return crossings(steps, path[:half], start, state) + crossings(steps, path[half:], state, end)[1:]


def _groups(batches: Iterator[pa.RecordBatch], columns: Sequence[str], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of sorted batches, grouped by their first columns."""
    rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in columns)))
    return groupby(rows, itemgetter(*range(keys)) if keys > 1 else lambda r: (r[0],))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for r in rows:
        held.append(r)
        if len(held) == 4096:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, h)) for h in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, h)) for h in held], schema)


def mark_faults(chats: DataFrame) -> DataFrame:
    """Numbers the rows (conv_id, turn, role, text) of all conversations and names the first fault of each.

    Rows go by turn, those without one first, and rows of one turn by role and text.
    Nulls in role and text count as one space.  Adds `at` (the row's number), `piece`
    and `fault`: blank (nothing but white space), duplicate (role and text seen
    earlier in the conversation), truncated (the last character ends no sentence) or
    null.
    """
    rows = chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
                        F.monotonically_increasing_id().alias("row"))
    rows = numbered(rows.withColumns({
        "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "whole": F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"),
        "digest": F.unhex(F.sha2("text", 256))}), ["conv_id", "turn", "role", "text", "row"], "at")
    first = rows.filter("not blank").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("whole"), "truncated")
    return rows.join(first, "at", "left").select(
        "conv_id", "turn", "role", "text", "at", F.floor(F.col("at") / PIECE).alias("piece"), fault.alias("fault"))


def find_edits(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of the conversations in `marked` (see `mark_faults`).

    Keeping a row is free, another role costs 2, deleting 3 and an inserted empty turn
    2; blank and repeated rows must go, and a truncated row that stays costs 1.

    Every piece of a conversation is first summed up as one table of costs.  The
    tables of a conversation are few, and give the states at which its pieces meet;
    then each piece is solved on its own.  Returns (edits, totals).  `edits` has, per
    row, `at`, `edits` (K keep, R new role, D delete, I insert; in order) and `roles`
    (the new roles, null for K and D).  `totals` has
    conv_id, cost and illegal, the number of neighbours whose roles can't follow each other.
    """
    speaker = F.coalesce(*(F.when(F.col("role").startswith(c), i) for i, c in enumerate("sua")), F.lit(3))
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT_OFF).otherwise(REMOVED)
    rows = stored(marked.select("conv_id", "piece", "at", (speaker * 3 + fault).alias("kind")), "turn-kinds")
    legal = {(0, 1), (1, 2), (2, 1)}

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[tuple]:
            for (conv, piece), own in _groups(batches, ("conv_id", "piece", "kind"), 2):
                path = [kind for _, _, kind in own]
                cost, rank = zip(*(forward(STEPS, path, s) for s in range(4)))
                yield conv, piece, sum(cost, []), sum(rank, []), path[0] // 3, path[-1] // 3, sum((a // 3, b // 3) not in legal for a, b in pairwise(path))
        yield from _batches(tables(), summed)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[tuple]:
            for (conv,), own in _groups(batches, summed.names, 1):
                own = list(own)
                steps = [tuple([flat[i:i + 4] for i in range(0, 16, 4)] for flat in r[2:4]) for r in own] + [STEPS[END]]
                at = crossings(steps, range(len(steps)), START, START)
                illegal = sum(r[6] for r in own) + sum((a[5], b[4]) not in legal for a, b in pairwise(own))
                cost = sum(step[0][a][b] for step, a, b in zip(steps, at, at[1:]))
                for i, r in enumerate(own):
                    last = i == len(own) - 1
                    yield conv, r[1], at[i], at[i + 1], last, cost if last else None, illegal if last else None
        yield from _batches(states(), met)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            for _, own in _groups(batches, ("conv_id", "piece", "at", "kind", "enter", "leave", "last"), 2):
                *_, enter, leave, last = next(own)
                at, path = zip(*(r[2:4] for r in own))
                states = crossings(STEPS, path, enter, leave)
                for i, (number, kind, a, b) in enumerate(zip(at, path, states, states[1:])):
                    edits, more = EDITS[kind][a][b][1], EDITS[END][b][START][1] if last and i == len(path) - 1 else ""
                    roles = []
                    for e in edits + more:
                        if e != "D":
                            a = SYSTEM if e == "K" and kind // 3 == 0 else _reply(a)
                        roles.append(NAMES[a] if e in "RI" else None)
                    yield number, edits + more, roles
        yield from _batches(edited(), solved)

    key, longs = [("conv_id", pa.int64()), ("piece", pa.int64())], pa.list_(pa.int64())
    summed = pa.schema([*key, ("cost", longs), ("rank", longs), ("first", pa.int64()), ("final", pa.int64()), ("illegal", pa.int64())])
    met = pa.schema([*key, ("enter", pa.int64()), ("leave", pa.int64()), ("last", pa.bool_()), ("cost", pa.int64()), ("illegal", pa.int64())])
    solved = pa.schema([("at", pa.int64()), ("edits", pa.string()), ("roles", pa.list_(pa.string()))])

    tables = (rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "at")
              .mapInArrow(sum_up, "conv_id long, piece long, cost array<long>, rank array<long>, first long, final long, illegal long"))
    states = stored(tables.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
                    .mapInArrow(meet, "conv_id long, piece long, enter long, leave long, last boolean, cost long, illegal long"), "turn-states")
    # A piece's states come first among its rows.
    both = rows.unionByName(states.select("conv_id", "piece", F.lit(-1).cast("long").alias("at"), "enter", "leave", "last"), allowMissingColumns=True)
    edits = (both.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "at")
             .select("conv_id", "piece", "at", "kind", "enter", "leave", "last").mapInArrow(solve, "at long, edits string, roles array<string>"))
    return edits, states.filter("last").select("conv_id", "cost", "illegal")


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """What became of every row: conv_id, piece, at, step (the edits of one row count from 0), edit, role and text.

    In this order, the rows with a role are the repaired conversation; deleted ones have none.
    """
    kept, gone = F.col("edit") == "K", F.col("edit") == "D"
    each = marked.join(edits, "at").select("conv_id", "piece", "at", "role", "text", "roles", F.posexplode(F.split("edits", "(?!^)(?!$)")).alias("step", "edit"))
    return each.select("conv_id", "piece", "at", "step", "edit", F.when(kept, F.col("role")).otherwise(F.get("roles", "step")).alias("role"),
                       F.when(F.col("edit") == "I", "").when(~gone, F.col("text")).alias("text"))


def fold_turns(turns: DataFrame) -> DataFrame:
    """Per conversation, all edits as one string (audit) and the digest of its lines `role:text` (repaired_sha256).

    Pieces become strings side by side; only the digest takes them one after the other.
    """
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line")
    parts = turns.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list(F.struct("at", "step", "edit", line))).alias("t"))
    parts = parts.select("conv_id", "piece", F.array_join("t.edit", "").alias("edits"),
                         F.when(F.exists("t", lambda t: t.line.isNotNull()), F.array_join("t.line", "\n")).alias("lines"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded() -> Iterator[tuple]:
            for (conv,), own in _groups(batches, ("conv_id", "edits", "lines"), 1):
                audit, digest, some = [], hashlib.sha256(), False
                for _, edits, lines in own:
                    audit.append(edits)
                    if lines is not None:
                        digest.update(("\n" * some + lines).encode())
                        some = True
                yield conv, "".join(audit), digest.hexdigest()
        yield from _batches(folded(), pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "edits", "lines")
            .mapInArrow(fold, "conv_id long, audit string, repaired_sha256 string"))


def repair_report(chats: DataFrame) -> DataFrame:
    """What is wrong with every conversation (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id; gaps, the turn numbers missing between the first and the last
    (0 without any); the rows whose first fault is blank, duplicate or truncated;
    illegal, neighbours whose roles can't follow each other; cost, audit and
    repaired_sha256 of the repair (see `find_edits`, `fold_turns`).  Rows without a
    conv_id are one conversation.
    """
    marked = mark_faults(chats)
    edits, totals = find_edits(marked)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    out = marked.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"),
                                        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    for more in (totals, fold_turns(repaired_turns(marked, edits))):
        more = more.withColumnRenamed("conv_id", "_id")
        out = out.join(more, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return out.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

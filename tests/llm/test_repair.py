"""Conversation repair against a search through all edit lists, on made-up turns."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from kintrace.llm import repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """All edit lists in order of cost, then of their letters, until one gives a sound conversation."""
    fault, todo = faults(rows), [(0, "", 0, ())]
    while True:
        cost, audit, at, done = heapq.heappop(todo)
        if at == len(rows) and SOUND.match("".join(r[:1] for r, _ in done)):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in done)
        ways = [(2, "I", 0, (r, "")) for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            ways.append((3, "D", 1, None))
            if fault[at] in (None, "truncated"):
                cut = fault[at] == "truncated"
                ways += [(cut, "K", 1, (role, text)), *((2 + cut, "R", 1, (r, text)) for r in ("user", "assistant"))]
        for c, e, n, turn in ways:
            new = done if turn is None else (*done, turn)
            if re.match(r"s?(ua)*u?\Z", "".join(r[:1] or "?" for r, _ in new)):
                heapq.heappush(todo, (cost + c, audit + e, at + n, new))


def test_repair_matches_a_search_through_all_edits(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 3)
    rnd = random.Random(12)
    said = ["Yes.", "No!", "Why", "Why", " ", "", "So?\n", "x.y"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    rows = {c: [(t * rnd.choice([1, 1, 2]) if t % 5 else t, rnd.choice(roles), rnd.choice(said)) for t in range(rnd.randrange(1, 8))] for c in range(150)}
    rows[200] = [(None, "user", "b."), (None, "assistant", "a."), (1, None, None), (1, "user", None), (9, None, "c.")]
    rows[201] = [(None, "user", "Hm.")]
    rows[None] = [(1, "user", "No id."), (3, "assistant", "None.")]
    flat = [(c, *r, "x", 1) for c, own in rows.items() for r in own]
    rnd.shuffle(flat)
    chats = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, fault string, at long")
    got = {r.conv_id: r for r in repair.repair_report(chats.repartition(3)).collect()}
    assert got.keys() == rows.keys()
    for conv, own in rows.items():
        own = sorted(((t is not None, t, " " if r is None else r, " " if x is None else x) for t, r, x in own), key=lambda r: (r[0], r[1] or 0, *r[2:]))
        turns, plain = [r[1] for r in own if r[0]], [r[2:] for r in own]
        cost, audit, text = cheapest(plain)
        r, fault = got[conv], faults(plain)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert [r.blank, r.duplicate, r.truncated] == [fault.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(plain))


def test_repaired_turns_come_back_as_rows(spark):
    chats = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 3, "user", "Bye.")],
                                  "conv_id long, turn long, role string, text string")
    marked = repair.mark_faults(chats)
    turns = repair.repaired_turns(marked, repair.find_edits(marked)[0]).orderBy("at", "step").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [("K", "user", "Hi."), ("D", None, None), ("K", "assistant", "Yes."), ("K", "user", "Bye."), ("I", "assistant", "")]


@pytest.mark.parametrize("role", ["user", "tool"])
def test_empty_and_hopeless_conversations(spark, role):
    chats = spark.createDataFrame([(1, 0, role, "")], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(chats.filter("false")).count() == 0
    r = repair.repair_report(chats).first()
    assert (r.blank, r.cost, r.audit, r.repaired_sha256) == (1, 3, "D", hashlib.sha256(b"").hexdigest())

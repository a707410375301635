"""Conversation operators against plain Python, on small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from lakeward.llm.conversation_repair import repair_conversations
from lakeward.llm.conversation_tree import prefix_tree, turn_keys

RNG = random.Random(3)
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_tree(convs: dict[int, list[tuple[str, str]]]) -> set:
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, own in members.items():
        below = [p for p in members if p[:len(node)] == node]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        found.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                   sum(len(p) == len(node) + 1 for p in below), len(leaves),
                   sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                   sha(",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node)))))
    return found


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_tree_matches_every_start(spark, partitions):
    # Made-up turns from a small set, so that starts repeat; some conversations are equal or without turns.
    turn = lambda: (RNG.choice(["user", None]), RNG.choice(["a", "bé", "", None]))
    convs = {c: [turn() for _ in range(RNG.choice([0, 1, 2, 3, 5, 9]))] for c in range(60)}
    convs |= {c: convs[8] for c in range(60, 80)} | {80: [("user", "x")] * 300, 81: [("user", "x")] * 299}
    rows = [(c, i if i else None, *t, "extra") for c, turns in convs.items() for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(old, (partitions, "false")):
            spark.conf.set(k, v)
        got = [tuple(r) for r in prefix_tree(turn_keys(spark.createDataFrame(rows, SCHEMA)), ids).collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(got) == len(set(got))
    assert set(got) == expected_tree({c: [(r or "", t or "") for r, t in turns] for c, turns in convs.items()})


def expected_repair(rows: list[tuple]) -> tuple:
    """The best of all edit sequences with up to two inserted turns in front of each row and at the end."""
    faults, seen = [], set()
    for _, role, text in rows:
        seen_before = (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if not text.strip() else "duplicate" if seen_before else "" if text.strip()[-1] in ".!?" else "truncated")
    options = [[e for e in ("D", "K", "Ru", "Ra") if e == "D" or f not in ("blank", "duplicate")] for f in faults]
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for choice in product(*options):
        cost = sum({"D": 2, "K": 0}.get(e, 1) + 5 * (f == "truncated" and e != "D") for e, f in zip(choice, faults))
        if best and cost > best[0]:
            continue
        for added in product(inserts, repeat=len(rows) + 1):
            total = cost + 5 * sum(map(len, added))
            if best and total > best[0]:
                continue
            lines, audit = [], ""
            for i, more in enumerate(added):
                lines += [({"u": "user", "a": "assistant"}[x], "") for x in more]
                audit += "I" * len(more)
                if i < len(rows):
                    audit += choice[i][0]
                    role = {"K": rows[i][1], "Ru": "user", "Ra": "assistant"}.get(choice[i])
                    lines += [] if role is None else [(role, rows[i][2])]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                new = (total, audit, sha("\n".join(f"{r}:{t}" for r, t in lines)))
                best = min(best or new, new)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), *best)


def test_repair_matches_all_edits(spark):
    # Made-up, deliberately broken conversations.
    convs = {c: [(RNG.choice([None, 1, 2, 4, 7]), RNG.choice(["user", "assistant", "system", "", "tool"]), RNG.choice(["Hi.", "No", " ", "Ok! ", "é?"]))
                 for _ in range(c % 5)] for c in range(60)}
    rows = [(c, t, r, x, "extra") for c, turns in convs.items() for t, r, x in turns]
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    got = {r["conv_id"]: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
           for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert got == {c: expected_repair(sorted(turns, key=order)) for c, turns in convs.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(turn_keys(none), none).collect() == [] == repair_conversations(none, none).collect()

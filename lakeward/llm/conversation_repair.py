"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Rows can be kept, given another role, deleted
or preceded by an empty turn. The cheapest edits come from a dynamic program
over the rows and the four states in which a conversation can be:

* Backwards, it gives the least cost from each row to the end, for each state.
  Only the costs at every k-th row are stored, k being the square root of the number of rows.
* Forwards, the costs of one block after the other are computed again from
  there, and the first edit in alphabetical order that keeps to the least cost is taken.

Each task takes its conversations one after the other. It holds one byte and
one hash for each row of the current one, and its texts in a file once they get large.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# The state after the user's or assistant's turn that each state needs next.
NEXT = [USER, USER, ASSISTANT, USER]
NEVER = 1 << 60
# A row's code: the letter of its role, and whether it must go or is cut off.
MUST_GO, CUT_OFF = 8, 4
LETTERS = "-sua"
IN_MEMORY = 16 << 20

WORDLESS = re.compile(r"[\x20\x09-\x0D]*\Z")
LAST = re.compile(r"[\x20\x09-\x0D]+\Z")
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits a row allows in a state, in alphabetical order: letter, cost and next state."""
    found = [("D", DELETE, state)]
    if code < MUST_GO:
        extra, role = TRUNCATED if code & CUT_OFF else 0, LETTERS[code % 4]
        if (state, role) in STEPS:
            found.append(("K", extra, STEPS[state, role]))
        found.append(("R", RELABEL + extra, NEXT[state]))
    return found


EDITS = [[edits(code, state) for state in range(4)] for code in range(16)]


def with_inserts(costs: list[int]) -> list[int]:
    """Least costs if empty turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return costs


def before(code: int, after: list[int]) -> list[int]:
    """Least costs in front of a row, from those behind it."""
    return with_inserts([min(cost + after[to] for _, cost, to in options) for options in EDITS[code]])


AT_END = with_inserts([0, NEVER, NEVER, 0])


def cheapest_edits(codes: bytes):
    """The letter and the state after each edit of the cheapest repair, the alphabetically first of equal ones."""
    block = isqrt(len(codes)) + 1
    stored, costs = {}, AT_END
    for i in range(len(codes), -1, -1):
        if i < len(codes):
            costs = before(codes[i], costs)
        if i % block == 0 or i == len(codes):
            stored[i] = costs
    state = START
    for start in range(0, len(codes), block):
        end = min(start + block, len(codes))
        ahead = [stored[end]]
        for i in range(end - 1, start - 1, -1):
            ahead.append(before(codes[i], ahead[-1]))
        for i in range(start, end):
            now, after = ahead.pop(), ahead[-1]
            while True:
                left = now[state]
                options = [("I", INSERT + now[NEXT[state]], NEXT[state])] + [(e, c + after[to], to) for e, c, to in EDITS[codes[i]][state]]
                letter, _, state = min(o for o in options if o[1] == left)
                yield letter, state
                if letter != "I":
                    break
    while state not in (START, ASSISTANT):
        state = NEXT[state]
        yield "I", state


class _Conversation:
    """What is known of a conversation's rows so far."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.seen = conv_id, bytearray(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.texts = tempfile.SpooledTemporaryFile(IN_MEMORY)

    def add(self, turn, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        letter = role[:1]
        if self.role is not None and self.role + letter not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = letter
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        code = max(LETTERS.find(letter), 0) if letter else 0
        if WORDLESS.match(text):
            self.blank, code = self.blank + 1, code | MUST_GO
        elif key in self.seen:
            self.duplicate, code = self.duplicate + 1, code | MUST_GO
        elif LAST.sub("", text)[-1] not in ".!?":
            self.truncated, code = self.truncated + 1, code | CUT_OFF
        self.seen.add(key)
        self.codes.append(code)
        for part in (role.encode(), text.encode()):
            self.texts.write(len(part).to_bytes(8, "little") + part)

    def _part(self) -> bytes:
        return self.texts.read(int.from_bytes(self.texts.read(8), "little"))

    def result(self) -> tuple:
        self.texts.seek(0)
        digest, audit, cost, lines, rows = hashlib.sha256(), [], 0, 0, iter(self.codes)
        for letter, state in cheapest_edits(bytes(self.codes)):
            audit.append(letter)
            role, text = b"", b""
            if letter == "I":
                cost += INSERT
            else:
                role, text = self._part(), self._part()
                cut = next(rows) & CUT_OFF and letter != "D"
                cost += {"D": DELETE, "K": 0, "R": RELABEL}[letter] + (TRUNCATED if cut else 0)
            if letter != "D":
                if letter != "K":
                    role = b"user" if state == USER else b"assistant"
                digest.update((b"\n" if lines else b"") + role + b":" + text)
                lines += 1
        self.texts.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(audit), digest.hexdigest())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [c.split() for c in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(zip(*rows), columns)],
                                      [name for name, _ in columns])


def _repaired(batches):
    """One row for each conversation, from rows sorted by conversation and turn."""
    current = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.result())
                current = _Conversation(conv_id)
            current.add(turn, role, text)
        if done:
            yield _batch(done)
    if current:
        yield _batch([current.result()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, null roles and texts count
    as empty. Rows are taken in the order of turn, nulls first, equal ones by role and text.
    ``conversations``, with a column conv_id, adds conversations without rows, which are sound.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate
    and truncated (rows by their first fault: no visible character, role and text seen before, no
    mark at the end of the last sentence); illegal (neighbours whose roles don't follow each other);
    cost and audit (the letters of the edits: keep, relabel, delete, insert) of the repair, and
    repaired_sha256, a hash of its ``role:text`` lines.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    found = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, RESULT)
    if conversations is None:
        return found
    none = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0) | {
        "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return (conversations.select(F.col("conv_id").alias("id")).distinct().join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .drop("conv_id").withColumnRenamed("id", "conv_id").fillna(none))

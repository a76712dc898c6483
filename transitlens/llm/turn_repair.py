"""Repair of chat transcripts whose turns are missing, blank, repeated, cut off or misattributed.

A sound transcript is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  The cheapest edits that make a transcript
sound are found by iterative-deepening A*: a depth-first search in alphabetical
order of the edits, repeated under a rising bound on the cost.  Each state that
failed keeps a lower bound of what it still costs, which prunes later visits.

Every turn passes through a sorted partition twice, first as a mark and then
with its text.  So a task holds a few bytes a turn, never the texts of a whole
transcript.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
# What stands last so far: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (NOTHING, ASSISTANT)
ANSWERS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Costs of the edits Delete, Insert, Keep and Rerole, and of leaving a turn cut off.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 3, 2, 0, 2, 1
# Turns searched at a time, from the end of a transcript to its start.
BLOCK = 32

RESULT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


@lru_cache(None)
def open_edits(mark: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before a turn in alphabetical order: letter, cost, turns used, what is last then.

    A mark is the first letter of a turn's role, in upper case if the turn is
    cut off; "x" for a turn that must go, "?" for an unknown role and "" at the end.
    """
    answer, edits = ANSWERS[last], []
    if mark:
        edits.append(("D", DELETE, 1, last))
    edits.append(("I", INSERT, 0, answer))
    if mark and mark != "x":
        extra = CUT_OFF if mark.isupper() or mark == "!" else 0
        then = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(mark.lower())
        if then == answer or then == SYSTEM and last == NOTHING:
            edits.append(("K", KEEP + extra, 1, then))
        edits.append(("R", REROLE + extra, 1, answer))
    return edits


@lru_cache(1 << 16)
def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a transcript, the alphabetically first of several.

    Long transcripts are searched from their end in blocks, so that the known
    costs of later turns keep the time in proportion to their length.
    """
    n = len(marks)
    least = [[0] * 4 for _ in range(n + 1)]     # proven lower bounds of the cost from here on

    def search(turn: int, last: int, end: int) -> list[str] | None:
        """The first way to the turn ``end`` within the bound; without one, the bound rises."""
        way, edits = [(turn, last, least[turn][last], iter(open_edits(marks[turn:turn + 1], last)))], []
        while way:
            turn, last, budget, untried = way[-1]
            if turn == end and (end < n or last in SOUND):
                return edits
            for letter, cost, used, then in untried:
                if least[turn + used][then] <= budget - cost:
                    edits.append(letter)
                    way.append((turn + used, then, budget - cost,
                                iter(open_edits(marks[turn + used:turn + used + 1], then))))
                    break
            else:
                least[turn][last] = min(cost + least[turn + used][then] for _, cost, used, then
                                        in open_edits(marks[turn:turn + 1], last))
                way.pop()
                del edits[-1:]
        return None

    for start in range(n - n % BLOCK, 0, -BLOCK):
        for last in range(4):
            while search(start, last, min(start + BLOCK, n)) is None:
                pass
    while (edits := search(0, NOTHING, n)) is None:
        pass
    return least[0][NOTHING], "".join(edits)


class Transcript:
    """One transcript on its way through a task: its marks first, then its texts."""

    def __init__(self, key):
        self.key, self.marks, self.last_role, self.turn = key, [], None, None
        self.first_turn, self.turns = None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.digest, self.edits, self.at, self.last, self.written = sha256(), None, 0, NOTHING, False

    def mark(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turn, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last_role = initial
        known, cut = initial in ("s", "u", "a"), fault == "truncated"
        self.marks.append("x" if fault in ("blank", "duplicate") else
                          (initial.upper() if cut else initial) if known else "!" if cut else "?")

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True

    def insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self.at, self.last = self.at + 1, ANSWERS[self.last]
            self.write(NAMES[self.last], "")

    def hear(self, role: str, text: str) -> None:
        if self.edits is None:
            self.cost, self.edits = cheapest_edits("".join(self.marks))
        self.insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "K":
            self.last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            self.write(role, text)
        elif edit == "R":
            self.last = ANSWERS[self.last]
            self.write(NAMES[self.last], text)

    def result(self) -> tuple:
        self.insert()
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.cost, self.edits, self.digest.hexdigest())


def repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per transcript from sorted turns that come as marks first, then with their texts."""
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    talk = None
    for batch in batches:
        done = []
        for key, spoken, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if talk is None or key != talk.key:
                done += [talk.result()] if talk else []
                talk = Transcript(key)
            if spoken:
                talk.hear(role, text)
            else:
                talk.mark(turn, role, fault)
        yield packed(done)
    if talk:
        yield packed([talk.result()])


def repair_transcripts(turns: DataFrame) -> DataFrame:
    """Faults of every transcript in ``turns`` and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    null role or text counts as one space, and null turns come first.  Turns of
    the same number are taken by role and text.  Each turn has one fault at most:
    ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no
    closing mark).  ``illegal`` counts neighbours whose roles can't follow each
    other, ``gaps`` missing numbers.  ``audit`` has the first letters of the edits
    Delete, Insert, Keep and Rerole, and ``repaired_sha256`` the digest of the
    repaired ``role:text`` lines.  An empty table gives no rows.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    closing = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(closing == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~closing.isin(".", "!", "?"), "truncated"))
    # All steps work on the same partitions, so the texts are shuffled once.
    marked = (said.repartition("conv_id").withColumn("place", F.row_number().over(in_order))
              .withColumn("fault", fault)
              .withColumn("spoken", F.explode(F.array(F.lit(False), F.lit(True))))
              .sortWithinPartitions("conv_id", "spoken", "place")
              .select("conv_id", "spoken", "turn", "role", F.when(F.col("spoken"), F.col("text")), "fault"))
    result = RESULT.format(turns.schema["conv_id"].dataType.simpleString())
    fields = [pa.field(name, {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32()}.get(
        kind, pa.string())) for name, kind in (c.split(" ") for c in result.split(", "))]
    return marked.mapInArrow(lambda batches: repair(batches, pa.schema(fields)), result)

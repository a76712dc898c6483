"""Cheapest edits against full enumeration, and transcripts through Spark."""

import itertools
import random
import re
from functools import cache
from hashlib import sha256

from transitlens.llm.turn_repair import cheapest_edits, repair_transcripts


@cache
def by_enumeration(marks, so_far=""):
    """Cost and letters of the best edits, trying every one, with two inserts in a row at most."""
    def grows(said):
        return re.fullmatch("s?(ua)*u?", said)

    found = [(0, "")] if not marks and re.fullmatch("(s?(ua)+)?", so_far) else []
    tail = so_far if len(so_far) < 4 else so_far[-2:] if so_far[-2] == "u" else so_far[-3:]

    def take(letter, cost, rest, said):
        if grows(said):
            for more, edits in [by_enumeration(rest, said)]:
                found.append((cost + more, letter + edits))

    if marks:
        take("D", 3, marks[1:], tail)
        extra = marks[0] in "SUA!"
        if marks[0] != "x":
            if marks[0].lower() in "sua":
                take("K", extra, marks[1:], tail + marks[0].lower())
            for role in "ua":
                take("R", 2 + extra, marks[1:], tail + role)
    for inserted in ("u", "a", "ua", "au"):
        said = tail + inserted
        if grows(said):
            if marks:
                # Followed by a turn that stays or goes, never by a third insert.
                rest = [("D", 3, said)]
                extra = marks[0] in "SUA!"
                if marks[0] != "x":
                    rest += [("K", extra, said + marks[0].lower())] * (marks[0].lower() in "sua")
                    rest += [("R", 2 + extra, said + role) for role in "ua"]
                for letter, cost, then in rest:
                    if grows(then):
                        more, edits = by_enumeration(marks[1:], then)
                        found.append((2 * len(inserted) + cost + more, "I" * len(inserted) + letter + edits))
            elif re.fullmatch("s?(ua)+", said):
                found.append((2 * len(inserted), "I" * len(inserted)))
    return min(found, default=(10**9, ""))


def test_cheapest_edits_equal_enumeration():
    for n in range(5):
        for marks in itertools.product("suaSUAx?!", repeat=n):
            assert cheapest_edits("".join(marks)) == by_enumeration("".join(marks)), marks


def test_long_transcripts_equal_enumeration():
    rng = random.Random(1)
    for _ in range(60):
        marks = "".join(rng.choices("suaUAx?", (1, 9, 9, 1, 1, 1, 1), k=rng.randint(60, 200)))
        assert cheapest_edits(marks) == by_enumeration(marks)


def digest(*turns):
    return sha256("\n".join(turns).encode()).hexdigest()


def test_transcripts(spark):
    # Made-up turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 5, "user", "Hello there"), (2, 7, "user", "Who is it?"), (2, 7, "user", "Who is it?"),
        (2, 9, "assistant", " \n"),
        (3, None, None, None), (3, None, "tool", "Done!  "),
        (4, 3, "assistant", "Yes."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns],
                                  "conv_id long, turn long, role string, text string, place string")
    got = {r[0]: tuple(r)[1:] for r in repair_transcripts(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Why?", "assistant:So.")),
        2: (2, 1, 1, 1, 2, 9, "KRDD", digest("user:Hello there", "assistant:Who is it?")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes.")),
    }
    assert repair_transcripts(table.limit(0)).count() == 0

"""Conversation repair against the best of all edit strings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache
from itertools import product

import pytest

from shopflow.llm.conversations import cheapest_edits, repair, repaired_turns, reports

TURNS = "conv_id long, turn long, role string, text string, step string, edit int"
NOTHING = hashlib.sha256(b"").hexdigest()


def best_by_recursion(turns: str) -> tuple[int, str]:
    """Least (cost, edits) over every choice at every turn."""

    def after(last: str, role: str) -> bool:
        return role == {"": "u", "s": "u", "u": "a", "a": "u"}[last] or (last == "" and role == "s")

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        next_role = "a" if last == "u" else "u"
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            options.append((5, "I", i, next_role, inserts + 1))
        if i < len(turns):
            turn, cut = turns[i].lower(), 5 * turns[i].isupper()
            options.append((2, "D", i + 1, last, 0))
            if turn != "-":
                options.append((1 + cut, "R", i + 1, next_role, 0))
                if turn in "sua" and after(last, turn):
                    options.append((cut, "K", i + 1, turn, 0))
        results = []
        for cost, edit, *node in options:
            more, edits = best(*node) if node else (0, "")
            results.append((cost + more, edit + edits))
        return min(results, default=(10**9, ""))

    return best(0, "", 0)


def test_edits_equal_the_best_of_all():
    for size in range(5):
        for turns in map("".join, product("suaoSUA-", repeat=size)):
            assert cheapest_edits(turns) == best_by_recursion(turns)
    pick = random.Random(1)
    for _ in range(500):
        turns = "".join(pick.choices("suauauaoSUA-", k=pick.randint(5, 40)))
        assert cheapest_edits(turns) == best_by_recursion(turns)


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 20_000 + "-" + "u") == (4, "K" * 40_001 + "DD")


def repaired(spark, rows, conversations=None):
    frame = repair(spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS).repartition(3), conversations)
    turns = {}
    for row in repaired_turns(frame).orderBy("conv_id", "step").collect():
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    return {r["conv_id"]: r for r in reports(frame).collect()}, turns


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be brief."), (2, 2, "user", "Why?"), (2, 2, "user", "Why?"), (2, 5, "user", "So."),
        (3, 0, "user", "\t "), (3, 1, "assistant", None), (3, None, None, "Who?"),
        (None, 0, "assistant", "Only me."),
        (5, 0, "user", "Cut of"), (5, 1, "assistant", "Yes. \n"),
    ]
    found, turns = repaired(spark, rows, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long"))
    assert found.keys() == {1, 2, 3, 5, 9, None}
    as_tuple = lambda i: tuple(found[i])[1:8]
    assert as_tuple(1) == (0, 0, 0, 0, 0, 0, "KK") and turns[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert as_tuple(2) == (3, 0, 1, 0, 2, 3, "KKDR")
    assert turns[2] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]
    assert as_tuple(3) == (0, 2, 0, 0, 1, 6, "DDD") and 3 not in turns
    assert as_tuple(None) == (0, 0, 0, 0, 0, 2, "D")
    assert as_tuple(5) == (0, 0, 0, 1, 0, 4, "DD")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    for i, expected in turns.items():
        text = "\n".join(f"{role}:{text}" for role, text in expected)
        assert found[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(spark):
    found, turns = repaired(spark, [])
    assert not found and not turns


@pytest.mark.parametrize("copies", [5000])
def test_repeats_of_one_turn(spark, copies):
    found, turns = repaired(spark, [(1, 0, "user", "Same."), (1, 1, "assistant", "Yes.")] + [(1, 2, "user", "Same.")] * copies)
    assert found[1]["duplicate"] == copies and len(turns[1]) == 2

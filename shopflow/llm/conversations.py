"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or nothing at all. The cheapest edits that make one sound are a
shortest path through a lattice: its nodes are (turns read, who spoke last), and its
edges keep, relabel, delete or insert a turn. Dijkstra's search runs from both ends at
once. When the two meet, all crossings of the least cost are finished, and of the
cheapest edit strings the alphabetically least is taken.

Turns stream past in order. Of a conversation, a task holds a few hundred bytes per
turn for the search, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # for leaving a turn that is cut off

# Who spoke last; a conversation may end with NOBODY or the ASSISTANT.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Whose turn it is after each of them, the system's first turn aside.
NEXT = (USER, USER, ASSISTANT, USER)
MUST_GO = "-"  # stands for a blank or repeated turn
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _may_speak(speaker: int | None, last: int) -> bool:
    return speaker == NEXT[last] or (speaker == SYSTEM and last == NOBODY)


def _edges(turns: str, node: int, forward: bool) -> Iterator[tuple[int, int, str]]:
    """(other node, cost, edit) of the edges that leave a node, or that reach it.
    A node's number is four times the turns read plus who spoke last. A turn is its
    role's initial, as a capital if cut off, or MUST_GO."""
    read, last = divmod(node, 4)
    at = read if forward else read - 1
    if 0 <= at < len(turns):
        turn, step = turns[at], 4 if forward else -4
        yield node + step, COSTS[DELETE], DELETE
        if turn != MUST_GO:
            extra, speaker = CUT_OFF * turn.isupper(), SPEAKERS.get(turn.lower())
            for before, after in [(last, s) for s in range(4)] if forward else [(s, last) for s in range(4)]:
                other = 4 * (at + forward) + (after if forward else before)
                if speaker == after and _may_speak(after, before):
                    yield other, COSTS[KEEP] + extra, KEEP
                if after == NEXT[before]:
                    yield other, COSTS[RELABEL] + extra, RELABEL
    for other in range(4):
        before, after = (last, other) if forward else (other, last)
        if after == NEXT[before]:
            yield 4 * read + other, COSTS[INSERT], INSERT


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of making ``turns`` sound, and the alphabetically least string
    of edits that has it."""
    ends = {4 * len(turns) + last: 0 for last in (NOBODY, ASSISTANT)}
    costs: tuple[dict[int, int], ...] = ({0: 0}, dict(ends))  # from the start, to an end
    heaps = ([(0, 0)], [(0, node) for node in sorted(ends)])
    least = min((costs[0][n] for n in ends if n in costs[0]), default=1 << 62)
    done: tuple[set[int], ...] = (set(), set())
    # Up to the least cost itself, so that no crossing of that cost is left out.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0] < heaps[0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for other, more, _ in _edges(turns, node, side == 0):
            if cost + more < costs[side].get(other, 1 << 62):
                costs[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))
                least = min(least, cost + more + costs[1 - side].get(other, 1 << 62))
    # What is left to pay from each node: where the searches met, and before that.
    left = dict(costs[1])
    found = [node for node in done[0] if costs[0][node] + left.get(node, 1 << 62) == least]
    before = set(found)
    while found:
        node = found.pop()
        left[node] = least - costs[0][node]
        for other, more, _ in _edges(turns, node, False):
            if other in done[0] and other not in before and costs[0][other] + more == costs[0][node]:
                before.add(other)
                found.append(other)
    node, edits = 0, []
    while node not in ends or left[node]:
        edit, node = min((e, o) for o, more, e in _edges(turns, node, True) if left.get(o, 1 << 62) + more == left[node])
        edits.append(edit)
    return least, "".join(edits)


remembered_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


class _Conversation:
    """What is known of a conversation while its turns pass in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.numbers = 0

    def add(self, turn: int | None, initial: str, fault: str | None, digest: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.numbers = turn, self.numbers + 1
        if self.last_initial is not None:
            self.counts["illegal"] += self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if fault != "blank" and digest in self.seen:
            fault = "duplicate"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        known = initial if initial in SPEAKERS else "o"
        self.turns.append({None: known, "truncated": known.upper()}.get(fault, MUST_GO))

    def report(self) -> dict[str, Any]:
        if self.last_turn is not None:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.numbers
        turns = "".join(self.turns)
        self.counts["cost"], audit = (remembered_edits if len(turns) < 64 else cheapest_edits)(turns)
        return {"conv_id": self.conv_id, "step": 0, "audit": audit, **self.counts}


READ = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    + [("audit", pa.string())]
    + [(name, pa.int64()) for name in COUNTS]
)
READ_COLUMNS = "conv_id long, step long, turn long, role string, text string, audit string, " + ", ".join(
    f"{name} long" for name in COUNTS
)
EDITED = READ.append(pa.field("edit", pa.string())).append(pa.field("checksum", pa.string()))
EDITED_COLUMNS = f"{READ_COLUMNS}, edit string, checksum string"


def _examined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns, numbered from 1 in each conversation, and one report with number 0."""
    current = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if current is None or current.conv_id != row["conv_id"]:
                if current is not None:
                    out.append(current.report())
                current = _Conversation(row["conv_id"])
            if row["digest"] is not None:
                current.add(row["turn"], row["role"][:1], row["fault"], row["digest"])
                out.append({name: row[name] for name in ("conv_id", "turn", "role", "text")} | {"step": len(current.turns)})
        yield pa.RecordBatch.from_pylist(out, schema=READ)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.report()], schema=READ)


class _Repair:
    """The edits of one conversation, as its turns pass in order."""

    def __init__(self, report: dict[str, Any]):
        self.report, self.place, self.last = report, 0, NOBODY
        self.text, self.begun = hashlib.sha256(), False

    def _put(self, edit: str, row: dict[str, Any]) -> dict[str, Any]:
        self.place += 1
        if edit == KEEP:
            self.last = SPEAKERS[row["role"][:1]]
        elif edit != DELETE:
            self.last = NEXT[self.last]
            row = row | {"role": NAMES[self.last]}
        if edit != DELETE:
            line = f"{row['role']}:{row['text']}"
            self.text.update((f"\n{line}" if self.begun else line).encode("utf-8", "replace"))
            self.begun = True
        return {"conv_id": self.report["conv_id"], "step": self.place, "edit": edit, **row}

    def inserted(self) -> Iterator[dict[str, Any]]:
        """The turns to insert here."""
        while self.report["audit"][self.place : self.place + 1] == INSERT:
            yield self._put(INSERT, {"turn": None, "text": ""})

    def edited(self, row: dict[str, Any]) -> dict[str, Any]:
        return self._put(self.report["audit"][self.place], {name: row[name] for name in ("turn", "role", "text")})

    def end(self) -> dict[str, Any]:
        return self.report | {"checksum": self.text.hexdigest()}


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit in order, and each report at the end of its conversation."""
    current = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["step"]:
                out.append(current.edited(row))
            else:
                if current is not None:
                    out.append(current.end())
                current = _Repair(row)
            out += current.inserted()
        yield pa.RecordBatch.from_pylist(out, schema=EDITED)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.end()], schema=EDITED)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair conversations given as turns (conv_id long, turn long, role, text).

    A conversation's turns are read in the order of turn, nulls first, then of role and
    text; a null role or text is one space. A turn's first fault counts: blank; duplicate
    (role and text seen before); truncated (the last character that is no white space
    is none of ``.!?``). Blank and repeated turns must go. Roles count by their initials.
    Other columns are ignored, and conv_id may be null.

    Returns one row per edit and one report per conversation. Edits have step (from 1),
    edit (K keep, R relabel, D delete, I insert), turn, role and text as repaired, or as
    deleted. Reports have step 0, the counts of faults, of illegal neighbours (other than
    system-user, user-assistant and assistant-user) and of gaps in the turn numbers, the
    cost, the audit (all edits) and the SHA-256 of the repaired ``role:text`` lines.
    ``conversations`` (conv_id) may name some that have no turns left; they get a report too.
    """
    white = r"\\x20\\x09-\\x0D"
    rows = turns.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id", "CAST(turn AS BIGINT) AS turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text"
    ).selectExpr(
        "*",
        f"CASE WHEN NOT text RLIKE '[^{white}]' THEN 'blank' WHEN NOT text RLIKE '[.!?][{white}]*\\\\z' THEN 'truncated' END AS fault",
        "md5(CAST(concat(role, '\\0', text) AS BINARY)) AS digest",
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # The second sort moves nothing between tasks: it puts each report before its turns.
    examined = rows.mapInArrow(_examined, READ_COLUMNS).sortWithinPartitions("conv_id", "step")
    return examined.mapInArrow(_edited, EDITED_COLUMNS)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the sound conversations, numbered anew by step."""
    return repaired.where(f"step > 0 AND edit <> '{DELETE}'").select("conv_id", "step", "turn", "role", "text")


def reports(repaired: DataFrame) -> DataFrame:
    return repaired.where("step = 0").select("conv_id", *COUNTS, "audit", F.col("checksum").alias("repaired_sha256"))

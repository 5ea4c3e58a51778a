"""Repair the turn order of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Every turn may be kept, given another role or deleted, and
empty turns may be inserted; a Viterbi search over the role of the last turn finds
the cheapest edits. Its back-pointers form a tree whose nodes count the paths that
still need them. As soon as all surviving paths share their first edits, these are
settled, handed on and forgotten, so memory holds only the undecided end of a
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripscope.llm.words import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: Faults of a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: States: nothing yet, or the initial of the last turn's role.
START, ENDS = "", ("", "a")
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _next_turn(state: str) -> str:
    """The only turn that can be inserted after a state."""
    return "a" if state == "u" else "u"


def edits_between(initial: str, fault: int) -> dict[tuple[str, str], tuple[int, str]]:
    """Cost and letters of the best edits for one turn, by the states before and after.

    Insertions stand before the turn, two at most: a third would return to an earlier state.
    """
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for before in FOLLOWERS:
        state = before
        for inserted in range(3):
            options = [(DELETE, state)]
            if fault in (SOUND, TRUNCATED):
                options += [(REROLE, _next_turn(state))] + [(KEEP, initial)] * (initial != "" and initial in FOLLOWERS[state])
            for edit, after in options:
                cost = COST[INSERT] * inserted + COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                found = (cost, INSERT * inserted + edit)
                best[before, after] = min(best.get((before, after), found), found)
            state = _next_turn(state)
    return best


#: The edits for every initial, others than s, u and a counting as none, and every fault.
EDITS = {(i, fault): edits_between(i, fault) for i in ("", "s", "u", "a") for fault in (SOUND, BLANK, DUPLICATE, TRUNCATED)}


class _Edit:
    """A node of the back-pointer tree; ``users`` are the later edits that build on it."""

    __slots__ = ("before", "letters", "turn", "users")

    def __init__(self, before: _Edit | None, letters: str, turn: tuple[str, str, int]):
        self.before, self.letters, self.turn, self.users = before, letters, turn, []
        if before is not None:
            before.users.append(self)


def _forget(edit: _Edit) -> None:
    """Drop an edit that no path needs, and those before it that only it needed."""
    while edit.before is not None and not edit.users:
        before, edit.before = edit.before, None
        before.users.remove(edit)
        edit = before


def repair(turns: Iterator[tuple[str, str, int]]) -> Iterator[tuple[str, str, str, int]]:
    """The cheapest edits of one conversation, in order: letter, role, text and cost of each.

    ``turns``: role, text and fault. Of equally cheap repairs the one whose letters
    come first in ASCII order is taken. Surviving paths are kept in the order of
    all their letters, so a tie is decided by the complete undecided ends
    without reading them again.
    """
    root = _Edit(None, "", ("", "", SOUND))
    # By state: cost, place among the paths in order of their letters, and last edit.
    paths = {START: (0, 0, root)}
    state = START

    def settled(edit: _Edit) -> Iterator[tuple[str, str, str, int]]:
        nonlocal state
        role, text, fault = edit.turn
        for letter in edit.letters:
            if letter == DELETE:
                yield letter, role, text, COST[letter]
                continue
            state = role[:1] if letter == KEEP else _next_turn(state)
            extra = TRUNCATED_COST * (fault == TRUNCATED and letter != INSERT)
            yield letter, role if letter == KEEP else ROLES[state], "" if letter == INSERT else text, COST[letter] + extra

    for turn in turns:
        initial = turn[0][:1]
        table = EDITS[initial if initial in ROLES or initial == "s" else "", turn[2]]
        chosen: dict[str, tuple] = {}
        for (before, after), (cost, letters) in table.items():
            if before in paths:
                so_far, place, last = paths[before]
                found = (so_far + cost, place, letters, last)
                if after not in chosen or found[:3] < chosen[after][:3]:
                    chosen[after] = found
        # Whatever follows a state can follow an assistant turn too, at most a system turn must go.
        for state_behind, extra in ((START, COST[DELETE]), ("s", 0)):
            if {state_behind, "a"} <= chosen.keys() and chosen[state_behind][0] > chosen["a"][0] + extra:
                del chosen[state_behind]
        old = paths
        ordered = sorted(chosen, key=lambda s: chosen[s][1:3])
        paths = {s: (chosen[s][0], place, _Edit(chosen[s][3], chosen[s][2], turn)) for place, s in enumerate(ordered)}
        for _, _, last in old.values():
            _forget(last)
        while len(root.users) == 1:
            root = root.users[0]
            root.before = None
            yield from settled(root)
    ends = []
    for last_state, (cost, place, last) in paths.items():
        for inserted in range(3):
            if last_state in ENDS:
                ends.append((cost + COST[INSERT] * inserted, place, inserted, last))
            last_state = _next_turn(last_state)
    _, _, inserted, last = min(ends, key=lambda e: e[:3])
    rest = []
    while last is not root:
        rest.append(last)
        last = last.before
    for edit in reversed(rest):
        yield from settled(edit)
    yield from settled(_Edit(None, INSERT * inserted, ("", "", SOUND)))


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their faults, each conversation in one piece and in order.

    Sorting spills to disk, and readers go through a conversation turn by turn.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    last = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS.decode())), -1, 1)
    judged = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
              .select("*", last.alias("last"), F.sha2("text", 256).alias("digest")).repartition("conv_id"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return judged.withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy") \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its turns, read only as far as asked."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 500)
            for row in zip(*[c.to_pylist() for c in batch.slice(at, 500).columns], strict=True))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns of every repaired conversation, and those deleted.

    Input and rules are those of ``repair_report``.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, place, *edit[:3]) for conv_id, rows in _by_conversation(batches)
                         for place, edit in enumerate(repair(row[2:] for row in rows))), TURNS)

    return _ordered_turns(conversations).mapInArrow(edit, from_arrow_schema(TURNS))


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """Faults, cheapest edits and digest of one conversation, read once."""
    found = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0)
    numbers, illegal = [], 0

    def counted() -> Iterator[tuple[str, str, int]]:
        nonlocal illegal
        before = None
        for _, turn, role, text, fault in rows:
            found[fault] += 1
            if turn is not None:
                # First, last and number of different turns; they come in order.
                if not numbers:
                    numbers.extend((turn, turn, 1))
                elif turn != numbers[1]:
                    numbers[1:] = turn, numbers[2] + 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            yield role, text, fault

    audit, digest, cost, line_break = [], hashlib.sha256(), 0, b""
    for letter, role, text, price in repair(counted()):
        audit.append(letter)
        cost += price
        if letter != DELETE:
            digest.update(line_break + f"{role}:{text}".encode())
            line_break = b"\n"
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return conv_id, gaps, found[BLANK], found[DUPLICATE], found[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text``.

    ``gaps``: missing turn numbers between the first and the last. ``blank``,
    ``duplicate`` (role and text came before) and ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end) count turns by their first fault. ``illegal``: neighbours
    whose roles can't follow each other. ``cost`` and ``audit``: the edits of
    ``repair``. ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    Null roles and texts count as one blank. Turns without a number come first,
    and turns with one number in order of role and text. A conversation is
    read by one task, turn by turn, since its digest depends on all before.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(conv_id, rows) for conv_id, rows in _by_conversation(batches)), REPORT, 50)

    return _ordered_turns(conversations).mapInArrow(report, from_arrow_schema(REPORT))

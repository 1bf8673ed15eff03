"""Repairs the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Spark brings the turns of a conversation together and sorts them; a dynamic program
then runs over the sorted stream and carries its state from one Arrow batch to the next. What it has to
remember per turn is one small number, the step it took. Turns and steps of a conversation that
outgrows its buffer go to a file in the shared folder and are read back once the cheapest edits are known.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import WorkFolder

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: What each edit costs, by its letter: keep, change the role, delete, insert.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5  # for a turn that stays although its last sentence is cut off
#: What may follow what: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {("s", START): SYSTEM, ("a", USER): ASSISTANT} | {("u", at): USER for at in (START, SYSTEM, ASSISTANT)}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: From any state the best continuation of another one can be had for less than this.
HOPELESS = 12
BUFFER_CHARACTERS = 1 << 24
ROWS_AT_ONCE = 5000
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
MESSAGE = "position long, edit string, role string, text string"


def _after_inserts(state: int, count: int) -> int:
    """The state after inserting turns; which role an insert has follows from the state before it."""
    for _ in range(count):
        state = ASSISTANT if state == USER else USER
    return state


class Edits:
    """The dynamic program: for every state the cheapest edits so far, the first by letters among equals.

    A front holds cost and rank of the best edits that lead to each state; ranks order the letters
    written so far. Costs are relative to the least one and states without hope are left out, so only
    a few different fronts exist, and each step from one to the next is worked out once.
    """

    def __init__(self):
        self.fronts = [((START, 0, 0),)]
        self.origins: list[dict] = [{}]
        self.spent = [0]
        self.step = cache(self.step)

    def step(self, front: int, initial: str, usable: bool, truncated: bool) -> int:
        """Number of the step that follows ``front`` when a turn with this first letter of its role comes."""
        best: dict[int, tuple] = {}
        for state, cost, rank in self.fronts[front]:
            for inserts in range(3):
                at, spent = _after_inserts(state, inserts), cost + inserts * COSTS["I"]
                options = [("D", at)]
                if usable:
                    options += [("K", FOLLOWS.get((initial, at)))] + [("R", FOLLOWS.get((new, at))) for new in "ua"]
                for letter, to in options:
                    if to is not None:
                        extra = TRUNCATED_COST if truncated and letter != "D" else 0
                        found = (spent + COSTS[letter] + extra, rank, "I" * inserts + letter, state)
                        best[to] = min(best.get(to, found), found)
        least = min(found[0] for found in best.values())
        best = {to: found for to, found in best.items() if found[0] - least <= HOPELESS}
        order = sorted({found[1:3] for found in best.values()})
        self.fronts.append(tuple((to, found[0] - least, order.index(found[1:3])) for to, found in sorted(best.items())))
        self.origins.append({to: (found[3], found[2]) for to, found in best.items()})
        self.spent.append(least)
        return self._known(len(self.fronts) - 1)

    def _known(self, number: int) -> int:
        """An earlier step that is the same in all respects, or this one."""
        same = (self.fronts[number], self.origins[number], self.spent[number])
        for other in range(1, number):
            if (self.fronts[other], self.origins[other], self.spent[other]) == same:
                for made in (self.fronts, self.origins, self.spent):
                    made.pop()
                return other
        return number

    def finish(self, front: int) -> tuple[int, int, int]:
        """Cost to complete the conversation, the inserts at its end, and the state before them."""
        ends = [
            (cost + inserts * COSTS["I"], rank, inserts, state)
            for state, cost, rank in self.fronts[front]
            for inserts in range(3)
            if _after_inserts(state, inserts) in COMPLETE
        ]
        cost, _, inserts, state = min(ends)
        return cost, inserts, state


class Turns:
    """Turns of one conversation with their steps, in blocks that move to a file once they fill the buffer."""

    def __init__(self, folder: str, buffer_characters: int):
        self.folder, self.limit = folder, buffer_characters
        self.rows: list[tuple[str, str]] = []
        self.steps = array("I")
        self.held = 0
        self.stored: list[tuple[int, int, int]] = []  # start, bytes of the steps, bytes of the rows
        self.file_system = self.path = self.out = None

    def add(self, role: str, text: str, step: int) -> None:
        self.rows.append((role, text))
        self.steps.append(step)
        self.held += len(text) + 1
        if self.held > self.limit:
            self._store()

    def _store(self) -> None:
        if self.out is None:
            self.file_system, folder = fs.FileSystem.from_uri(self.folder)
            self.path = f"{folder}/{uuid.uuid4().hex}"
            self.out = self.file_system.open_output_stream(self.path)
        steps, rows = self.steps.tobytes(), pickle.dumps(self.rows)
        self.stored.append((self.out.tell(), len(steps), len(rows)))
        self.out.write(steps)
        self.out.write(rows)
        self.rows, self.steps, self.held = [], array("I"), 0

    def close(self) -> None:
        if self.out is not None:
            self.out.close()

    def steps_backwards(self) -> Iterator[int]:
        yield from reversed(self.steps)
        if self.stored:
            with self.file_system.open_input_file(self.path) as file:
                for start, size, _ in reversed(self.stored):
                    yield from reversed(array("I", file.read_at(size, start)))

    def forwards(self) -> Iterator[tuple[str, str]]:
        if self.stored:
            with self.file_system.open_input_file(self.path) as file:
                for start, size, rows in self.stored:
                    yield from pickle.loads(file.read_at(rows, start + size))
        yield from self.rows

    def remove(self) -> None:
        """Delete the file this object wrote, if any."""
        if self.out is not None:
            self.file_system.delete_file(self.path)


def _repaired(turns: Turns, edits: Edits, front: int) -> tuple[int, str, Iterator[tuple[str, str, str]]]:
    """Cost after the last turn, the letters of all edits, and the turns that result with their edits."""
    cost, at_end, state = edits.finish(front)
    written = ["I" * at_end]
    for step in turns.steps_backwards():
        state, letters = edits.origins[step][state]
        written.append(letters)
    audit = "".join(reversed(written))

    def messages() -> Iterator[tuple[str, str, str]]:
        rows, at = turns.forwards(), START
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(rows)
            if letter == "D":
                continue
            if letter == "K":
                at = FOLLOWS[role[0], at]
            else:
                at = _after_inserts(at, 1)
                role = ROLES[at]
            yield letter, role, text

    return cost, audit, messages()


def _conversation(rows: Iterable[tuple], edits: Edits, turns: Turns) -> tuple[list, Iterator[tuple[str, str, str]]]:
    """Numbers of the report that come before the digest, and the repaired turns."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    front = cost = illegal = distinct = 0
    first = last = before = None
    for _, present, turn, role, text, repeated in rows:
        if not present:
            continue
        if turn is not None and turn != last:
            last, distinct = turn, distinct + 1
            first = turn if first is None else first
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in SENTENCE_ENDS else None
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + role[:1] not in LEGAL_PAIRS
        before = role[:1]
        front = edits.step(front, before, fault in (None, "truncated"), fault == "truncated")
        cost += edits.spent[front]
        turns.add(role, text, front)
    turns.close()
    at_end, audit, messages = _repaired(turns, edits, front)
    gaps = int(last) - int(first) + 1 - distinct if distinct else 0
    return [gaps, *counts.values(), illegal, cost + at_end, audit], messages


def _sorted_turns(turns: DataFrame, ids: DataFrame | None, columns: tuple[str, ...]) -> DataFrame:
    """Turns by conversation and in order; ids and turn numbers travel as text, which is exact with nulls."""
    conversation, turn, role, text = (F.col(c) for c in columns)
    blank = F.lit(" ")
    rows = turns.select(
        conversation.alias("conversation"),
        F.lit(True).alias("present"),
        turn.cast("long").alias("turn"),
        F.coalesce(role, blank).alias("role"),
        F.coalesce(text, blank).alias("text"),
    )
    if ids is not None:
        nothing = (F.lit(None).cast("long"), F.lit(""), F.lit(""))
        rows = rows.union(ids.select(conversation).distinct().select(conversation, F.lit(False), *nothing))
    together = rows.repartition("conversation")
    # Turns of one conversation already share a partition, so this window only sorts.
    earlier = Window.partitionBy("conversation", "present", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = together.withColumn("repeated", F.row_number().over(earlier) > 1)
    return marked.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "repeated").select(
        F.col("conversation").cast("string"), "present", F.col("turn").cast("string"), "role", "text", "repeated"
    )


def _stream(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].array for name in batch.columns))


def _run(turns: DataFrame, ids: DataFrame | None, columns: tuple[str, ...], buffer: int, reports: bool) -> DataFrame:
    folder = WorkFolder(turns.sparkSession, "conversations").new_folder()

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, rows = Edits(), []
        names = ["conversation", *(field.split()[0] for field in (REPORT if reports else MESSAGE).split(", "))]
        for conversation, group in groupby(_stream(batches), key=itemgetter(0)):
            held = Turns(folder, buffer)
            numbers, messages = _conversation(group, edits, held)
            digest = hashlib.sha256()
            for position, (edit, role, text) in enumerate(messages):
                if reports:
                    digest.update((f"\n{role}:{text}" if position else f"{role}:{text}").encode("utf-8", "replace"))
                    continue
                rows.append((conversation, position, edit, role, text))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            held.remove()
            if reports:
                rows.append((conversation, *numbers, digest.hexdigest()))
            if len(rows) >= ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    found = _sorted_turns(turns, ids, columns).mapInPandas(repair, f"conversation string, {REPORT if reports else MESSAGE}")
    key = F.col("conversation").cast(turns.schema[columns[0]].dataType).alias(columns[0])
    return found.select(key, *found.columns[1:])


COLUMNS = ("conv_id", "turn", "role", "text")


def repair_reports(
    turns: DataFrame,
    ids: DataFrame | None = None,
    columns: tuple[str, ...] = COLUMNS,
    buffer_characters: int = BUFFER_CHARACTERS,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``columns`` name the conversation, turn number, role and text. ``gaps`` counts missing turn numbers.
    The first fault of a turn counts: ``blank`` text, ``duplicate`` of an earlier role and text, or
    ``truncated`` before the end of a sentence. ``illegal`` counts neighbours whose roles do not follow
    each other. ``audit`` has one letter per edit: Keep, Rerole, Delete (blank and duplicate turns must go)
    and Insert; of equally cheap ones the first in alphabetical order. ``repaired_sha256`` is the digest of
    the lines ``role:text``.

    Null turn numbers come first; turns with equal numbers are ordered by role and text. Null roles
    and texts count as blank, and a null conversation is one of its own. ``ids`` may name conversations
    of which no turn is left: they get zeros, an empty audit and the digest of an empty text.
    """
    return _run(turns, ids, columns, buffer_characters, reports=True)


def repaired_turns(
    turns: DataFrame, columns: tuple[str, ...] = COLUMNS, buffer_characters: int = BUFFER_CHARACTERS
) -> DataFrame:
    """The repaired conversations: ``position`` from 0, the ``edit`` behind each turn, ``role`` and ``text``.

    Input rules are those of :func:`repair_reports`. Deleted turns do not appear.
    """
    return _run(turns, None, columns, buffer_characters, reports=False)

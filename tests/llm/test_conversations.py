"""Repaired conversations against a plain search over all edits. All chat turns here are made up."""

import hashlib
import random
from functools import cache

import pytest

from panelkit.llm.conversations import repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, conversation string"
SPACE = " \t\n\v\f\r"


def faults(turns: list[tuple]) -> list[str]:
    """First fault of each (turn, role, text)."""
    found, seen = [], set()
    for _, role, text in turns:
        said = text.strip(SPACE)
        repeated = (role, text) in seen
        seen.add((role, text))
        found.append("blank" if not said else "duplicate" if repeated else "" if said[-1] in ".!?" else "truncated")
    return found


def plain_repair(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and result of the cheapest edits, the first by letters among equals."""
    found = faults(turns)

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def follow(cost: int, letter: str, role: str | None, text: str, step: int) -> None:
            initial = last if role is None else role[:1]
            if role is not None and last + initial not in ("s", "u", "su", "ua", "au"):
                return
            rest = best(at + step, initial, 0 if step else inserted + 1)
            message = () if role is None else ((role, text),)
            options.append((cost + rest[0], letter + rest[1], message + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                follow(5, "I", role, "", 0)
        if at < len(turns):
            _, role, text = turns[at]
            follow(2, "D", None, "", 1)
            if found[at] in ("", "truncated"):
                extra = 5 if found[at] else 0
                if role:
                    follow(extra, "K", role, text, 1)
                for new in ("user", "assistant"):
                    follow(1 + extra, "R", new, text, 1)
        return min(options, default=(10**9, "", ()))

    cost, audit, messages = best(0, "", 0)
    return cost, audit, list(messages)


def plain_report(turns: list[tuple]) -> tuple:
    """The report on one conversation, given its (turn, role, text) in any order."""
    filled = ((t, *(" " if value is None else value for value in rest)) for t, *rest in turns)
    turns = sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found = faults(turns)
    cost, audit, messages = plain_repair(turns)
    numbers = {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(found.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in messages).encode()).hexdigest(),
    )


def made_up_conversations(seed: int, number: int, longest: int) -> dict:
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "Why?", "Because", "", " \n", None, "No! ", "Go on.", "And then", "Fine.", "Tell me more."]

    def turn(at: int) -> tuple:
        return (rng.choice([at, at, at, at + 1, None]), rng.choice(roles), rng.choice(texts))

    return {i: [turn(at) for at in range(rng.randrange(1, longest))] for i in range(number)}


def rows_of(conversations: dict) -> list[tuple]:
    return [(conv, *turn, "clashing name") for conv, turns in conversations.items() for turn in turns]


@pytest.fixture
def small_batches(spark):
    """Three rows an Arrow batch, so that conversations run over many of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("buffer_characters", [1 << 24, 5])
def test_reports_equal_a_search_over_all_edits(spark, small_batches, buffer_characters):
    conversations = made_up_conversations(7, 300, 9) | {2**60 + 1: [(5, "user", "Hi."), (2**40, "assistant", "Hello.")]}
    turns = spark.createDataFrame(rows_of(conversations), TURNS)
    got = {r[0]: tuple(r)[1:] for r in repair_reports(turns, buffer_characters=buffer_characters).collect()}
    assert got == {conv: plain_report(rows) for conv, rows in conversations.items()}


def test_repaired_turns_give_the_digest_of_the_report(spark, small_batches):
    conversations = made_up_conversations(8, 60, 12)
    turns = spark.createDataFrame(rows_of(conversations), TURNS)
    texts: dict = {}
    for row in sorted(repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        assert row.position == len(texts.setdefault(row.conv_id, []))
        texts[row.conv_id].append(f"{row.role}:{row.text}")
    for conv, rows in conversations.items():
        assert plain_report(rows)[-1] == hashlib.sha256("\n".join(texts.get(conv, [])).encode()).hexdigest()


def test_giant_conversation_is_spilled_and_repaired(spark):
    pairs = spark.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    extra = pairs.where("turn % 1000 = 7").selectExpr("conv_id", "turn", "role", "'' AS text")
    report = repair_reports(pairs.union(extra), buffer_characters=20_000).first()
    assert (report.gaps, report.blank, report.cost, len(report.audit)) == (0, 30, 60, 30_030)
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(30_000))
    assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_conversations_without_turns_and_null_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Hello.", "")], TURNS)
    ids = spark.createDataFrame([(None,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns, ids).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[4] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[None][-2] == "KK" and len(got) == 2
    assert repair_reports(turns.limit(0)).count() == 0 and repaired_turns(turns.limit(0)).count() == 0

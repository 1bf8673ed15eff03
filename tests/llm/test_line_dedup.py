"""Repeated lines against a plain count over all documents."""

import random
import re
from collections import defaultdict

import pytest

from panelkit.llm.line_dedup import drop_repeated_lines

DOCS = "doc_id long, text string, dropped string, id string"
SPACE = " \t\n\v\f\r"


def plain_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def plain_result(docs: list[tuple]) -> list[tuple]:
    """(id, text, lines, dropped lines) of each document."""
    holders = defaultdict(set)
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add((doc_id is not None, doc_id))
    result = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")

        def stays(line: str) -> bool:
            found = holders[plain_key(line)]
            return len(plain_key(line)) < 20 or len(found) < 3 or max(found)[1] == doc_id

        kept = [line for line in lines if stays(line)]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def made_up_docs(number: int) -> list[tuple]:
    """Invented documents with menus, near-short lines in several scripts, blank, null and repeated rows."""
    rng = random.Random(5)
    menu = ["Home | News | About | Contact", "ünïcödé lïnés cöünt 20", "ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ", "nineteen characters", "exactly 20 character"]

    def line() -> str:
        text = rng.choice([*menu, f"a line of its own, number {rng.randrange(10**9)}", f"shared by a few {rng.randrange(60)}", ""])
        return rng.choice(["", " ", "\t\v"]) + rng.choice([text, text.upper()]) + rng.choice(["", "\r", " \f"])

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 30))), "clash", "clash") for i in range(number)]
    docs += [(number, None, None, None), (number + 1, "", "", ""), (number + 2, "\n\n", "", ""), (None, menu[0], "", "")]
    docs += docs[:3] + [(number + 3, "\n".join(f"row {i % 700} of a very long table" for i in range(20_000)), "", "")]
    return docs


@pytest.mark.parametrize("most_bits", [1 << 29, 1 << 13])
def test_equals_a_plain_count(spark, most_bits):
    docs = made_up_docs(300)
    table = spark.createDataFrame(docs, DOCS).repartition(7)
    assert sorted(map(tuple, drop_repeated_lines(table, most_bits=most_bits).collect()), key=str) == plain_result(docs)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0

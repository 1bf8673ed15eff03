"""Codes proposed from similar names, against comparing all pairs of made-up names."""

from __future__ import annotations

import random
import unicodedata

from panelkit.operators import names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def changed(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é", "land"]) + name[at + rng.randrange(2) :]
    return name


def test_no_similar_pair_is_lost(spark):
    rng = random.Random(9)
    syllables = ["al", "da", "bel", "ta", "né", "st", "ön", "ka", "ia", " "]
    known = {"".join(rng.choices(syllables, k=rng.randrange(1, 12))).strip() or "a" for _ in range(150)}
    asked = {changed(rng, name) or "b" for name in known for _ in range(3)} | {"ab", "x", "alda" * 12}
    found = names.similar_names(
        spark.createDataFrame([(n,) for n in asked], "name string"), spark.createDataFrame([(n,) for n in known], "known string")
    )
    expected = {(a, b) for a in asked for b in known if 5 * edits(a, b) <= max(len(a), len(b))}
    assert {(r["name"], r["known"]) for r in found.collect()} == expected and len(expected) > 150


def test_spellings_ties_and_missing_names(spark):
    rows = ["Côte d'Alda", unicodedata.normalize("NFD", " CÔTE D'ALDA"), "Belta", "World", None, " "]
    unnamed = spark.createDataFrame([(r,) for r in rows], "entity string")
    areas = spark.createDataFrame(
        [("CDA", "Côte d'Alda"), ("BB2", "Beltx"), ("BB1", "Belty"), ("ZZZ", "Be"), ("NUL", None)], "area_code string, area_name string"
    )
    got = {r["name"]: tuple(r)[1:] for r in names.codes_for_names(unnamed, areas, "entity").collect()}
    assert got == {"côte d'alda": (2, 1.0, ["CDA"]), "belta": (1, 0.8, ["BB1", "BB2"]), "world": (1, None, [])}

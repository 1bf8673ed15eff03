"""Ranked search against scoring every document for every query."""

import math
import random
import re

import pytest

from panelkit.llm import search

DOCS = "doc_id long, text string, item_id string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranks(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    held = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    number, length = len(held), sum(len(words) for _, words in held)
    result = set()
    for item_id, text in items:
        scores = []
        for doc_id, words in held:
            m, score = 100 - 90 + 90 * len(words) * number // length, 0
            for term in set(terms(text)):
                tf, df = words.count(term), sum(term in other for _, other in held)
                if tf:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))
                    score += weight * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        result |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return result


def made_up_corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented texts over a small vocabulary with frequent words, copies, blank and null ones."""
    rng = random.Random(seed)
    words = ["the", "Of", "ÜBER", "naïve", "x1", *(f"w{i}" for i in range(60))]
    weights = [30, 20, 5, 5, 5, *(60 / (i + 1) for i in range(60))]

    def text(longest: int) -> str:
        return "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(words, weights, k=rng.randrange(1, longest)))

    texts = [text(80) for _ in range(250)]
    texts += texts[:30] + ["", None, "...", text(30_000)]
    ids = rng.sample(range(10**12), len(texts))
    items = [(i, text(15)) for i in range(20)] + [(50, None), (51, ""), (52, "nothing like it"), (53, "the")]
    return [(i, t, "clash", "clash") for i, t in zip(ids, texts)], items


@pytest.mark.parametrize(("share", "stretch", "block"), [(1 << 21, 256, 2000), (300, 2, 7)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, share, stretch, block):
    monkeypatch.setattr(search, "SHARE_POSTINGS", share)
    monkeypatch.setattr(search, "FIRST_STRETCH", stretch)
    docs, items = made_up_corpus(4)
    found = search.best_documents(
        spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, "item_id long, text string"), 10, queries_at_once=block
    )
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, items, 10))


def test_repeated_items_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox", "", ""), (7, "red fox", "", ""), (7, "red fox", "", ""), (1, "dog", "", "")], DOCS)
    items = spark.createDataFrame([(1, "red"), (1, "red"), (1, "fox"), (None, "dog")], "item_id long, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in search.best_documents(docs, items, 3).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 7), (1, 2, 7), (1, 3, None), (None, 1, 1)], key=str)
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0

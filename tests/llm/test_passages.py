"""Benchmark passages against edit distances worked out for every place, and on texts that repeat themselves."""

import random
import time
import tracemalloc

from panelkit.llm import decontamination
from panelkit.llm.decontamination import PassageIndex, edit_budget, squeezed


def least_edits(passage: bytes, text: bytes) -> int:
    """Fewest edits that turn some part of the text into the passage."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (letter != other)))
    return min(row)


def test_equals_the_edit_distance_on_small_texts():
    rng = random.Random(11)
    passages = ["".join(rng.choices("ab" if i % 3 else "abcdefgh", k=rng.randrange(40, 90))) for i in range(30)]
    index = PassageIndex(list(range(30)), [p.encode() for p in passages])
    found_any = 0
    for _ in range(60):
        letters = list(rng.choice(passages))
        for _ in range(rng.randrange(7)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "h", "xy"])
        text = "".join(rng.choices("abcd", k=rng.randrange(60))) + "".join(letters) + "ab" * rng.randrange(20)
        expected = {i for i, p in enumerate(passages) if least_edits(p.encode(), text.encode()) <= edit_budget(len(p))}
        assert {hit[0] for hit in index.find(text)} == expected
        found_any += bool(expected)
    assert found_any > 20


def test_portions_do_not_matter(monkeypatch):
    text = "abab" * 60 + "the quick brown fox jumps over the lazy dog" + "a" * 99
    index = PassageIndex([1, 2, 3], [squeezed(t) for t in ("ab" * 30, "quick brown fox jumps over the lazy", "a" * 40)])
    whole = index.find(text)
    monkeypatch.setattr(decontamination, "PLACES_AT_ONCE", 7)
    assert index.find(text) == whole and {hit[0] for hit in whole} == {1, 2, 3}


def test_a_million_equal_letters_stay_in_memory():
    index = PassageIndex([1], [b"a" * 10_000])
    tracemalloc.start()
    began = time.time()
    found = index.find("a" * 1_000_000)
    assert found and found[0][0] == 1
    assert tracemalloc.get_traced_memory()[1] < 500_000_000 and time.time() - began < 60
    tracemalloc.stop()


def test_short_items_are_found_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Paris!"), (2, "I love Paris."), (3, None), (4, " 4 2 ")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "paris"), (8, "42"), (9, "?!"), (None, "paris")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0, 6, 0), (4, 8, 0, 5, 0)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3}

"""Toxicity, licence, benchmark and pseudonym scans on invented texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import decontamination, licenses, pseudonyms, toxicity
from panelkit.llm.decontamination import PassageIndex, edit_budget, squeezed


def test_toxicity_learns_words_and_pairs_that_are_harmless_alone():
    # Invented: "blob" is always toxic, "zig" and "zag" only together.
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(3000):
        extra = [[], ["blob"], ["zig"], ["zag"], ["zig", "zag"]][i % 5]
        texts.append(" ".join(rng.sample(filler, 20) + extra))
        labels.append(int(i % 5 in (1, 4)))
    slots = [toxicity.terms(t) for t in texts]
    model = toxicity.fit(slots[:2000], np.array(labels[:2000]))
    predicted = [model.score(s) >= 0.5 for s in slots[2000:]]
    assert np.mean(np.array(predicted) == np.array(labels[2000:])) > 0.97


def test_toxicity_learns_rare_pairs_of_common_words():
    # Invented: "blob" is toxic, in every ninth text; the common words "group" and "verb" only together.
    rng = random.Random(2)
    filler = [f"word{i}" for i in range(2000)]

    def text(*extra: str) -> np.ndarray:
        return toxicity.terms(" ".join(rng.sample(filler, 30) + list(extra)))

    kinds = [(("group", "verb"), 30), (("group",), 970), (("verb",), 970), ((), 8030)]
    rows = [(text(*words), int(len(words) == 2)) for words, count in kinds for i in range(count) if i % 9 or len(words) == 2]
    rows += [(text("blob", *words), 1) for words, count in kinds[1:] for _ in range(0, count, 9)]
    model = toxicity.fit([t for t, _ in rows], np.array([y for _, y in rows]))

    def flagged(*extra: str) -> float:
        return np.mean([model.score(text(*extra)) >= 0.5 for _ in range(200)])

    assert flagged("group", "verb") > 0.9 and flagged("blob") > 0.9
    assert max(flagged("group"), flagged("verb"), flagged()) < 0.02


def test_toxicity_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 100_000), (None, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (9, 0), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.train(docs, known)
        scores = [r[0] for r in docs.select(toxicity.toxicity(model, docs.text, docs)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def passages(seed: int = 4) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(40)) for _ in range(20)]


def test_passages_within_the_edit_budget_are_found_in_place():
    rng = random.Random(6)
    items = passages()
    index = PassageIndex(list(range(20)), [squeezed(p) for p in items])
    for which, item in enumerate(items):
        letters = list(item)
        for _ in range(edit_budget(len(squeezed(item)))):
            at = rng.choice([i for i, c in enumerate(letters) if c != " "])
            letters[at] = rng.choice(["", "z", letters[at] + "y"]) or ""
        before, edited = "Éİ: some words, ", "".join(letters).upper()
        (found,) = index.find(f"{before}{edited}. And more words")
        item_id, start, end, edits = found
        assert item_id == which and edits <= edit_budget(len(squeezed(item)))
        assert abs(start - len(before)) <= 3 and abs(end - len(before) - len(edited)) <= 3


def test_other_texts_hold_no_passage(spark):
    items = spark.createDataFrame(
        [(i, p) for i, p in enumerate(passages())] + [(90, None), (91, "short"), (None, "x" * 50)],
        "item_id long, text string",
    )
    rows = [(1, " ".join(passages(99))), (2, None), (3, ""), (4, "x" * 200_000), (5, passages()[3]), (5, passages()[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found] == [(5, 3, 0, len(passages()[3]), 0)] * 2
    clean = decontamination.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4]
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_license_notices_with_changes_and_places(spark):
    text = "é Licensed under the\nAPACHE Licence, version 2.0! Then ** Released under the MIT License. under the license"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "the " * 50_000)], "doc_id long, text string")
    found = licenses.scan_licenses(docs).collect()
    spans = {(r.doc_id, r.license, round(r.coverage, 2)): text[r.start : r.end] for r in found}
    assert spans == {
        (1, "Apache-2.0", 0.88): "Licensed under the\nAPACHE Licence, version 2.0",
        (1, "MIT", 1.0): "Released under the MIT License",
    }


def test_similar_notices_name_their_own_licence():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version."
    )
    notices = {
        gnu.format("program", "", "2"): ["GPL-2.0"],
        gnu.format("library", "", "2"): ["GPL-2.0"],
        gnu.format("program", "", "3"): ["GPL-3.0"],
        gnu.format("library", "Library ", "2"): ["LGPL-2.0"],
        gnu.format("library", "Lesser ", "2.1"): ["LGPL-2.1"],
        gnu.format("program", "Lesser ", "3"): ["LGPL-3.0"],
        gnu.format("program", "Affero ", "3"): ["AGPL-3.0"],
        gnu.format("program", "", "7"): [],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to "
        "this work.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": [
            "CC-BY-NC-SA-3.0"
        ],
    }
    assert {text: [f[0] for f in index.find(text, licenses.MIN_COVERAGE)] for text in notices} == notices


def test_pseudonyms_keep_format_link_equal_values_and_can_be_undone(spark):
    # All numbers are invented; 4111 1111 1111 1111 is the customary test card.
    texts = [
        "card 4111 1111 1111 1111, or 4111111111111111; call +1 (555) 555-0100.",
        "10.1.2.3 on 2021-02-28 and 28.02.2021",
        "not real: 4111111111111112, 999.1.1.1, 2021-02-30",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key one")
    first, second, third, fourth, fifth = [r for r in hidden.orderBy("id").collect()]
    assert [first.replaced, second.replaced, third.replaced, fourth.replaced, fifth.replaced] == [3, 3, 0, 0, 0]
    assert third.text == texts[2] and fourth.text is None and fifth.text == ""
    spaced, plain = first.text[5:24], first.text[29:45]
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    digits = [int(d) for d in reversed(plain)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    day, again = second.text.split(" on ")[1].split(" and ")
    assert day.split("-") == again.split(".")[::-1]
    back = pseudonyms.pseudonymize(hidden.drop("replaced"), "key one", undo=True)
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_cards_beside_other_numbers_and_phones_with_short_groups_are_replaced(spark):
    # Invented texts; the card numbers are the customary test cards.
    card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"
    texts = [
        (f"{card} 12/27", [card], 1),
        ("4111111111111111 123", ["4111111111111111"], 1),
        (f"12345 {card} 123", [card], 1),
        (f"{card} {other} 99", [card, other], 2),
        ("3782 822463 10005 1234", ["3782 822463 10005"], 1),
        (f"{card} 28.02.2021", [card, "28.02.2021"], 2),
        ("+33 1 23 45 67 89 2021-02-28", ["1 23 45 67 89", "2021-02-28"], 2),
        ("+33 (0)1 23 45 67 89", ["1 23 45 67 89"], 1),
        ("12 15 18 22 31 44 56 61 70 82 93", [], 0),
        ("+1 2 3 4", [], 0),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(texts)], "id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key one")
    for (text, private, count), row in zip(texts, hidden.orderBy("id").collect()):
        assert row.replaced == count and not any(p in row.text for p in private), (text, row)
        assert [c if c in " /.+()-" else "0" for c in row.text] == [c if c in " /.+()-" else "0" for c in text]
        assert count or row.text == text
    first, second = (r.text for r in hidden.where("id < 2").orderBy("id").collect())
    assert first[:19].replace(" ", "") == second[:16] and first[19:] == " 12/27" and second[16:] == " 123"
    back = pseudonyms.pseudonymize(hidden.drop("replaced"), "key one", undo=True)
    assert [r.text for r in back.orderBy("id").collect()] == [t for t, *_ in texts]


def test_equal_phone_numbers_stay_linked_however_they_are_written(spark):
    # Invented numbers with country codes of one, two and three digits.
    spellings = [
        ["+1 (555) 555-0100", "+15555550100", "+1 555 555 0100"],
        ["+33 1 23 45 67 89", "+33123456789", "+33 (0)1 23 45 67 89", "+33-123-456-789"],
        ["+353 1 234 5678", "+35312345678"],
    ]
    docs = spark.createDataFrame([(i, t) for i, texts in enumerate(spellings) for t in texts], "id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key one")
    numbers = {i: set() for i in range(3)}
    for row in hidden.collect():
        numbers[row.id].add("".join(c for c in row.text.replace("(0)", "") if c.isdigit()))
    for (found,), code, texts in zip(numbers.values(), ["1", "33", "353"], spellings):
        assert found.startswith(code) and found != texts[1][1:]
    back = pseudonyms.pseudonymize(hidden.drop("replaced"), "key one", undo=True)
    assert sorted(r.text for r in back.collect()) == sorted(t for texts in spellings for t in texts)


def test_winnowing_finds_edited_notices_that_a_full_alignment_finds():
    rng = random.Random(4)
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    expected = found = 0
    for name, texts in licenses.TEMPLATES.items():
        for template in texts:
            for _ in range(8):
                words = template.split()
                for _ in range(rng.randrange(1 + len(words) // 8)):
                    words[rng.randrange(len(words))] = rng.choice(["", "other", "the new"])
                before = rng.choices(["some", "text", "of", "the", "file"], k=rng.randrange(9))
                text = " ".join([*before, *words, "and", "more"])
                numbers = [index.number.get(word, 0) for word in licenses._words(text)]
                which = next(i for i, t in enumerate(index.texts) if t == [index.number[w] for w in licenses._words(template)])
                wanted = index.texts[which]
                everywhere = (licenses.align(wanted, numbers, at) for at in range(-3, len(numbers)))
                matched, start, end = max(everywhere, key=lambda match: match[0])
                if matched >= licenses.MIN_COVERAGE * len(wanted) and index.telling_in(numbers[start:end]) == index.telling[which]:
                    expected += 1
                    found += any(hit[0] == name for hit in index.find(text, licenses.MIN_COVERAGE))
    assert expected > 150 and found >= 0.97 * expected


def luhn_valid(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def cards_of_row(row: str) -> list[tuple[int, int]]:
    """Start and end of the card numbers in a row of digit groups, found by trying all runs of groups."""
    groups = [(m.start(), m.end()) for m in re.finditer(r"\d+", row)]
    runs = []
    for i in range(len(groups)):
        for j in range(i, len(groups)):
            parts = row[groups[i][0] : groups[j][1]].split(" ")
            size = sum(map(len, parts))
            printed = j - i < 5 and all(len(p) >= 4 for p in parts[:-1]) and len(parts[-1]) >= 3
            if 13 <= size <= 19 and luhn_valid("".join(parts)) and (printed or j - i + 1 == len(groups)):
                runs.append((size != 16, -size, i, j))
    taken: set[int] = set()
    found = []
    for _, _, i, j in sorted(runs):
        if taken.isdisjoint(range(i, j + 1)):
            taken.update(range(i, j + 1))
            found.append((groups[i][0], groups[j][1]))
    return sorted(found)


def test_rows_of_digit_groups_equal_a_plain_search_for_cards(spark):
    # Random digits, made up for the test.
    draw = random.Random(5)
    rows = [
        " ".join(str(draw.randrange(10 ** (size - 1), 10**size)) for size in draw.choices((4, 4, 4, 6, 5, 3, 2), k=n))
        for n in [draw.randint(3, 14) for _ in range(400)]
    ]
    rows = [row for row in rows if len(re.sub(r"\D", "", row)) >= 13]
    cards = {re.sub(r"\D", "", row[a:b]) for row in rows for a, b in cards_of_row(row)}
    assert len(cards) > 50
    texts = spark.createDataFrame([(text,) for text in [*rows, *sorted(cards)]], "text string")
    hidden = pseudonyms.pseudonymize(texts.withColumn("old", F.col("text")), "key one")
    found = {r["old"]: (r["text"], r["replaced"]) for r in hidden.collect()}
    for row in rows:
        expected = list(row)
        for a, b in cards_of_row(row):
            digits = iter(found[re.sub(r"\D", "", row[a:b])][0])
            expected[a:b] = [next(digits) if mark.isdigit() else mark for mark in row[a:b]]
        assert found[row][0] == "".join(expected)


def test_a_row_of_ten_thousand_cards_is_replaced_in_one_go(spark):
    card = "4111 1111 1111 1111"  # the customary test card
    alone, row = (
        pseudonyms.pseudonymize(spark.createDataFrame([(text,)], "text string"), "key one").first()
        for text in (card, " ".join([card] * 10_000))
    )
    assert row["replaced"] == 10_000
    assert row["text"] == " ".join([alone["text"]] * 10_000)

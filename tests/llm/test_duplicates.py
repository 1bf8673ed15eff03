"""Exact and near duplicates against plain brute force, on rows with nulls, ties and repeats."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from panelkit.llm import components, exact_dedup, simhash
from panelkit.llm.storage import WorkFolder

DOCS = "doc_id long, text string, lang string, sha string"


def made_up_docs(seed: int = 3) -> list[tuple]:
    """Invented texts: copies that differ in white space, small edits, blank, null and very long ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(25)]
    texts = base + [t.replace(" ", "\t\n ", 3) for t in base[:10]] + [f"{t} {rng.choice(words)}" for t in base]
    texts += [None, "", "  ", "\n", " ".join(rng.choices(words, k=30_000))]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["en", None]), "clashing name") for i, t in zip(ids, texts)]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list, links: list[tuple]) -> dict:
    """Least member of every node's component."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rows = made_up_docs()
    bits = {i: plain_fingerprint(t) for i, t, *_ in rows}
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 2]
    docs = spark.createDataFrame(rows, DOCS)
    found = simhash.near_duplicates(docs, 3).collect()
    assert {r.doc_id: r.bits & (2**64 - 1) for r in found} == bits
    assert {r.doc_id: r.component_id for r in found} == groups(list(bits), near)
    kept = simhash.keep_one_of_each_group(docs, 3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups(list(bits), near).values())


def test_links_join_all_fingerprints_two_bits_apart(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= 1 << rng.choice([63, 62, 0, rng.randrange(64)])
            value ^= rng.choice([0, 1 << rng.randrange(64)])
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = simhash.links(spark.createDataFrame(signed, "bits long")).collect()
    linked = [(a & (2**64 - 1), b & (2**64 - 1)) for a, b in found]
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert all((a ^ b).bit_count() <= 2 for a, b in linked)
    assert groups(list(values), linked) == groups(list(values), near)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, None), (5, 4)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = components.connected_components(frame, WorkFolder(spark, "test")).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 130)]
    empty = components.connected_components(frame.limit(0), WorkFolder(spark, "test"))
    assert empty.count() == 0


def test_exact_duplicates_equal_grouping_by_text(spark):
    rows = made_up_docs()
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, DOCS)
    expected = []
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        expected.append((i, min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest()))
    for most_bits in (exact_dedup.FILTER_BITS, 64):  # the small filter is full, the result stays
        found = exact_dedup.exact_duplicates(docs, most_bits=most_bits)
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
        kept = exact_dedup.drop_copies(docs, most_bits=most_bits)
        stays = {e[0] for e in expected if e[3]}
        assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if r.doc_id in stays)


def test_unique_rows_pass_the_filter_at_any_size(spark):
    for rows in (20_000, 400_000):
        keys = spark.range(rows + 1000).selectExpr("sha2(cast(id % {} AS string), 256) AS sha".format(rows))
        suspects = keys.where(exact_dedup.repeated_key_test(keys)(F.col("sha"))).count()
        assert 2000 <= suspects < 2000 + 0.05 * rows


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a", "en", "x")] * 3 + [(None, "a", None, None), (None, "b", None, None)], DOCS)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.keep_id or -1, r.group_size, r.kept) for r in found) == [(-1, 1, True)] + [(1, 4, False)] * 3 + [
        (1, 4, True)
    ]
    assert sorted((r.doc_id or -1, r.text) for r in exact_dedup.drop_copies(docs).collect()) == [(-1, "b"), (1, "a")]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0), 3).count() == 0


def test_near_copies_go_by_row_and_not_by_id(spark):
    # Invented texts; the last two ids are null or shared by different texts.
    words = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, words[0]), (None, words[0]), (None, words[1]), (5, words[0]), (5, words[2]), (None, words[3]), (None, words[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each_group(docs, 3).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, words[0]), (None, words[1]), (5, words[2]), (None, words[3])]

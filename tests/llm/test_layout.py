"""Packing, sharding, archives, page decisions and the whole pipeline."""

import itertools
import random
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import packing, sharding, url_filter, warc
from panelkit.llm.url_filter import Rule


def test_best_fit_takes_the_tightest_allowed_bin():
    rng = random.Random(2)
    items = sorted(((rng.randrange(0, 60), rng.randrange(-1, 4), rng.randrange(-1, 30)) for _ in range(400)), reverse=True)
    places = packing.best_fit(*map(list, zip(*items)), capacity=100, per_source=2)
    bins: list[list] = []
    for (size, source, cluster), (chosen, start) in zip(items, places):
        rooms = [
            100 - sum(i[0] for i in content)
            for content in bins
            if sum(i[1] == source >= 0 for i in content) < 2 and not any(i[2] == cluster >= 0 for i in content)
        ]
        fitting = [room for room in rooms if room >= size]
        if chosen == len(bins):
            assert not fitting
            bins.append([])
        else:
            assert 100 - start == min(fitting)
        assert start == sum(i[0] for i in bins[chosen])
        bins[chosen].append((size, source, cluster))


def test_packing_places_every_word_once(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(0, "a"), (25, "a"), (10, None), (7, "b"), (7, "b"), (3, "b")])]
    rows += [(6, None, None), (7, "same text", "c"), (8, "same text", "c"), (8, "same text", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = packing.pack(docs, 10, packing.word_count(F.col("text")), F.col("source"), F.col("text"), block_pieces=5)
    out = found.collect()
    sizes = {i: len((t or "").split()) for i, t, _ in rows}
    assert {(r.doc_id, r.piece, r.piece_size) for r in out} == {
        (i, p, min(10, n - 10 * p)) for i, n in sizes.items() for p in range(max(1, -(-n // 10)))
    }
    assert len(out) == len(rows) + 2
    for _, members in itertools.groupby(sorted(out, key=lambda r: (r.sequence_id, r.sequence_start, r.piece_size)), key=lambda r: r.sequence_id):
        end = 0
        for r in members:
            assert r.sequence_start == end
            end += r.piece_size
        assert end <= 10
    assert len({r.sequence_id for r in out if r.doc_id in (7, 8)}) == 3
    assert packing.pack(docs.limit(0), 10, F.lit(1), F.col("source"), F.col("text")).count() == 0


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*(F.expr(f"id div {8**i} % 8").alias(n) for i, n in enumerate("xyz")))
    placed = cells.select("x", "y", "z", sharding.hilbert_index([F.col(c) for c in "xyz"], 3).alias("at"))
    path = sorted((r["at"], r.x, r.y, r.z) for r in placed.collect())
    assert [p[0] for p in path] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = [(i, "é" * (i % 7), "hot" if i % 3 else f"s{i}", None, "x") for i in range(500)] + [(500, None, None, "en", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard string")
    placed = sharding.document_shards(docs, 24)
    out = placed.collect()
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(24)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sorted(set(map(len, slots.values()))) == [20, 21] and len(out) == 502
    for r in out:
        data = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    sharding.write_shards(docs.dropDuplicates(["doc_id"]), placed.dropDuplicates(["doc_id"]), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).where("shard = 3").count() in (20, 21)
    assert sharding.document_shards(docs.limit(0), 24).count() == 0


def test_shards_cover_few_sources_with_a_common_beginning(spark):
    rows = [(i, f"https://crawl.example.org/dumps/{i % 40:03}", i * 7 % 1000) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed = sharding.hilbert_shards(docs, ["source", "size"], 16, ["doc_id"])
    boxes = placed.groupBy("shard").agg(F.count_distinct("source").alias("sources"), (F.max("size") - F.min("size")).alias("width")).collect()
    assert len(boxes) == 16 and max(b.sources for b in boxes) <= 20
    assert sum(b.sources for b in boxes) / 16 <= 14 and sum(b.width for b in boxes) / 16 <= 450


def test_normalised_archives_hold_the_same_records(tmp_path):
    records = [warc.page_record(i, f"http://a/{i}", bytes([i]) * i * 999, None if i % 3 else 0, "2020-01-01T00:00:00Z") for i in range(40)]
    source, target = str(tmp_path / "a.warc.gz"), str(tmp_path / "b.warc.gz")
    warc.write_stream(records, source)
    warc.normalize(source, target)
    assert list(warc.read_indexed(target)) == records
    data = (tmp_path / "b.warc.gz").read_bytes()
    offset, size, name = warc.read_index(target)[17]
    assert name == "<urn:page:17>" and zlib.decompress(data[offset : offset + size], 31) == records[17].encoded()
    assert list(warc.read_records(warc.inflate([data]))) == records


def test_equal_payloads_become_revisits(spark):
    rows = [(5, "u", "aé"), (2, None, "aé"), (3, "x\ny", None), (4, "u", ""), (1, "z", "b\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect()}
    assert found == {
        1: (13, "response", None), 2: (3, "response", None), 3: (0, "response", None), 4: (0, "revisit", 3), 5: (3, "revisit", 2)
    }
    large = {r.page_id: r.refers_to for r in warc.archive_pages(pages, min_revisit_bytes=1).collect()}
    assert large == {1: None, 2: None, 3: None, 4: None, 5: 2}
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_pages_with_null_and_repeated_ids(spark):
    rows = [(None, "u", "same"), (2**60 + 1, "u", "same"), (2**60 + 1, "u", "same"), (2**60 + 3, "v", "same"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect()), key=str)
    whole = [(0, "response", None)] * 2 + [(2**60 + 1, "response", None)] * 2
    assert found == sorted([*whole, (2**60 + 3, "revisit", 2**60 + 1)], key=str)


def test_aliases_share_a_decision_and_allow_comes_first(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/en/"), Rule("block", "net", "/")]
    rows = [
        (1, "http://a.org/x?utm_source=q", '<link rel="canonical" href="https://b.net/1">'),
        (2, "https://b.net/1#k", None),
        (3, "https://a.org/x/", ""),
        (4, "http://c.org/", "<meta http-equiv='refresh' content='0; url=http://Ok.com/y'>"),
        (5, "http://ok.com/y", '<link href="http://b.net/2" rel=canonical>'),
        (6, "http://b.net/2", ""),
        (7, "http://x.BAD.com/en/z?q", ""),
        (8, None, None),
        (9, "mailto:me", None),
        (10, "http://notbad.com/en/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {
        1: ("a.org", None, "block"), 2: ("b.net", "net/", "block"), 3: ("a.org", None, "block"),
        4: ("c.org", None, "allow"), 5: ("ok.com", "com/", "allow"), 6: ("b.net", "net/", "block"),
        7: ("x.bad.com", "bad.com/en/", "block"), 8: ("", None, "allow"), 9: ("", None, "allow"),
        10: ("notbad.com", "com/", "allow"),
    }
    assert url_filter.judge_pages(pages.limit(0), rules).count() == 0


def test_rules_fit_targets_without_a_page_and_relative_targets(spark):
    rules = [Rule("block", "net", "/es/"), Rule("block", "bad.org", "/"), Rule("allow", "good.org", "/")]
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://a.org/1", canonical("http://x.example.net/es/1"), "block"),
        (2, "http://a.org/2", canonical("http://x.example.net/es/"), "block"),
        (3, "http://b.org/3", canonical("//bad.org/x"), "block"),
        (4, "http://c.net/de/4?q", canonical("../es/./4"), "block"),
        (5, "http://d.org/p/5", canonical("other.html"), "block"),
        (6, "http://d.org/p/other.html", canonical("http://bad.org/"), "block"),
        (7, "http://e.org/7", canonical("/"), "block"),
        (8, "http://e.org", canonical("//bad.org/"), "block"),
        (9, "http://f.org/9", canonical("mailto:x@bad.org"), "allow"),
        (10, "http://g.org/10", canonical("http://bad.org/10"), "allow"),
        (11, "http://h.org/11", canonical("http://bad.org/10") + "<meta http-equiv=refresh content='0; url=//good.org/'>", "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {r[0]: r[3] for r in rows}


def test_pipeline_keeps_clean_documents_once(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    packed = corpus_pipeline.run(spark, small)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids) > 0.6 * docs.count()
    kept = docs.where(F.col("doc_id").isin(list(ids)))
    assert kept.select("text").distinct().count() == len(ids)

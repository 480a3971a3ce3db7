import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm.mixing import block_quotas, mix_sources, mixed_documents, shard_words
from touchline.llm.quality import COUNTS, SLACK, STEP, adaptive_cutoffs, judge_quality
from touchline.llm.sharding import _propagate, balanced_shards, cut_links
from touchline.llm.tables import read_table

from .rows import ODD, prose, table

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes):
    """Share by weight, cap at three times the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return capped | share
        capped |= over


@pytest.mark.parametrize("case", ["odd", "table"])
def test_mix_meets_its_targets(spark, sf_small, case):
    docs = read_table(spark, sf_small, "documents") if case == "table" else table(
        spark, ODD + [prose(i, 30 * (1 + (i % 4 == 1) * 20)) for i in range(80)]
    )
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall(WORD, text[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    block = -(-sum(sizes.values()) // 16384)
    assert all(abs(taken[s] - want[s]) <= 2 * block for s in sizes)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7)).collect())


def test_small_sources_stay_beside_large_ones(spark):
    large = spark.range(20).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text", "concat('s', id % 4) AS source")
    small = spark.createDataFrame([(100, "just a few words", None), (101, "one", "z")], "doc_id long, text string, source string")
    docs = large.unionByName(small)
    taken = {r.doc_id: (r.taken, r.target) for r in mix_sources(docs).collect()}
    assert taken[100] == (12, 12) and taken[101] == (3, 3)
    few = Counter(r.doc_id for r in mixed_documents(docs).select("doc_id").collect())
    assert few[100] == few[101] == 3
    # A source's only document comes even if the mix takes less than half of it.
    sized = [(0, "w " * 100, "a"), (1, "w " * 100, "b"), (2, "w " * 100, "c")]
    even = mixed_documents(spark.createDataFrame(sized, "doc_id long, text string, source string"))
    assert {r.doc_id for r in even.collect()} == {0, 1, 2}


def test_quotas_go_to_the_highest_quotients(spark):
    want = {"a": 530.0, "b": 241.5, "c": 17.0, None: 99.0}
    targets = spark.createDataFrame(list(want.items()), "source string, target double")
    seats, shares = Counter(), Counter()
    for i in range(40):
        best = max(sorted(want, key=lambda s: (s is None, s or "")), key=lambda s: want[s] / (2 * seats[s] + 1))
        seats[best] += 1
        shares[best, i % 4] += 1
    found = {(r.source, r.shard): r.blocks for r in block_quotas(targets, 40, 22, 4).collect()}
    assert found == dict(shares)
    # Sources with few blocks divide theirs again, down to words.
    words = Counter()
    for r in shard_words(targets, blocks=40, shards=4, settled=8).collect():
        words[r.source] += r.words
    assert words["a"] == seats["a"] * 22 and words["b"] == seats["b"] * 22
    assert abs(words["c"] - 17) <= 1 and words[None] in (seats[None] * 22, 99)


def test_quotas_decide_the_mix(spark, monkeypatch):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('word ', 100) AS text", "concat('s', id % 3) AS source")
    before = {r.source: r.taken for r in mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    half = lambda *args: shard_words(*args).withColumn("words", F.floor(F.col("words") / 2))
    monkeypatch.setattr("touchline.llm.mixing.shard_words", half)
    after = {r.source: r.taken for r in mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert all(after[s] == pytest.approx(before[s] / 2, abs=9) for s in before)


def test_mixed_documents_come_as_often_as_taken(spark):
    docs = table(spark, [None, ""] + [prose(i, 50) for i in range(60)])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = Counter(r.doc_id for r in mixed.collect())
    assert got[0] == got[1] == 1
    for r in mix_sources(docs).filter("size > 0").collect():
        assert abs(got[r.doc_id] - r.taken / r["size"]) <= 0.5


def test_shards_are_even_and_keep_links(spark):
    texts = ODD + [prose(i // 5, 8) for i in range(500)] + ["most of all"] * 300 + [prose(i, 9) for i in range(900, 2400)]
    found = balanced_shards(table(spark, texts))
    rows = found.collect()
    slots = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert len(rows) == len(texts) and len(slots) == 8 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    cut = cut_links(found.filter(F.col("text_crc32") != F.crc32(F.lit("most of all"))), ["text_crc32", "size"])
    assert cut.agg(F.sum("cut")).first()[0] < 0.15 * 500
    assert len({r.shard for r in rows if texts[r.doc_id] == "most of all"}) <= 4


def test_even_halves_meet_where_there_is_room(spark):
    halves = [(i, "even", i % 2) for i in range(4)]
    linked = spark.createDataFrame(halves, "row long, group string, shard int")
    for quotas, home in ([2, 9], 1), ([9, 2], 0), ([9, 9], 0):
        after, moved = _propagate(linked, quotas)
        assert moved == 2 and {r.shard for r in after.collect()} == {home}


def plain_counts(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = text.split("\n")
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines)), len(inside),
    )


def test_quality_counts_and_verdict(spark):
    junk = " ".join(w + "%%%" for w in prose(5, 300).split())
    texts = ODD + [prose(i, 100) for i in range(60)] + [prose(1, 60) + prose(2, 10) + prose(1, 60), junk]
    rows = judge_quality(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in COUNTS) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in rows if r.kept}
    assert set(range(len(ODD), len(ODD) + 60)) <= kept and len(texts) - 1 not in kept


def test_cutoffs_follow_their_group(spark):
    """Computed plainly from the sorted values, cutoffs agree within a bucket's width."""
    rng = random.Random(4)
    rows = [
        (lang, source, *[rng.lognormvariate(i + (source == "b"), 0.3) for i in range(len(SLACK))])
        for lang, source, n in (("en", "a", 300), ("en", "b", 120), ("en", "small", 7), (None, None, 5)) for _ in range(n)
    ]
    counted = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{m} double" for m in SLACK))
    found = {(r.lang, r.source): r for r in adaptive_cutoffs(counted).collect()}
    assert found == {(r.lang, r.source): r for r in adaptive_cutoffs(counted.repartition(5)).collect()}
    for (lang, source), row in found.items():
        like = [r for r in rows if r[:2] == (lang, source)]
        like = like if len(like) >= 100 else [r for r in rows if r[0] == lang]
        like = like if len(like) >= 100 else rows
        for i, (measure, (under, over)) in enumerate(SLACK.items(), 2):
            values = sorted(r[i] for r in like)
            low, high = (values[-(-len(values) * q // 4) - 1] for q in (1, 3))
            near = 8 * high * (STEP - 1)
            assert abs(row[f"max_{measure}"] - high - max(3 * (high - low), over)) < near
            assert under is None or abs(row[f"min_{measure}"] - low + max(3 * (high - low), under)) < near
    assert found["en", "a"].max_word_length != found["en", "b"].max_word_length


def test_empty_tables(spark):
    none = table(spark, [])
    assert [f(none).count() for f in (mix_sources, mixed_documents, balanced_shards, judge_quality)] == [0] * 4

"""Lexical search, hard negatives and shards against plain versions, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dqengine.llm import hard_negatives as negatives
from dqengine.llm import lexical_search
from dqengine.llm.sharding import longest_walk, place, shuffle_into_shards, write_shards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]


def plain_search(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in queries:
        if text is not None:
            wanted[item_id].update(terms(text))
    rows = []
    for item_id, of in wanted.items():
        scored = []
        for doc_id, c in counts:
            spread = 10 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * spread))
                        for t in of if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, i + 1, None if null else doc_id, -score) for i, (score, null, doc_id) in enumerate(sorted(scored)[:k])]
    return rows


def some_docs(n, seed=1):
    draw = random.Random(seed)
    vocabulary = [f"w{int(draw.paretovariate(0.6))}" for _ in range(400)] + ["É", "été", "A1", "a1", "日本"]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, k=draw.randint(1, 60)))) for i in range(n)]
    return docs + [(n, None), (n + 1, ""), (n + 2, " . "), (None, docs[0][1]), (3, docs[3][1]), (n + 3, docs[5][1]), (n + 4, "w1 w2 " * 30_000)]


def key(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("chars", [200, 1 << 24])
def test_search_equals_scoring_every_document(spark, monkeypatch, chars):
    docs = some_docs(300)
    queries = [(i, text) for i, (_, text) in enumerate(some_docs(25, seed=2))] + [(1, "w1 w7"), (None, "w1 w3 été"), (99, "unknown")]
    monkeypatch.setattr(lexical_search, "SEGMENT_CHARS", chars)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id int, text string"), 4)
    assert key(map(tuple, found.collect())) == key(plain_search(docs, queries, 4))


def test_search_answers_many_queries_in_blocks(spark, monkeypatch):
    docs, queries = some_docs(40), [(f"q{i}", text) for i, (_, text) in enumerate(some_docs(20, seed=3)[:20])]
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 800)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"), 3)
    assert key(map(tuple, found.collect())) == key(plain_search(docs, queries, 3))


def test_search_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame(some_docs(6), "doc_id long, text string"), spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), queries).isEmpty()
    assert lexical_search.search(docs, queries.limit(0)).isEmpty()


def plain_negatives(rows, positives=5, wanted=5):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, v) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, own == label) for b, (i, own, w) in enumerate(usable) if b != a)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(s, i) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score][:wanted]
            out += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fits)]
    return out


@pytest.mark.parametrize("leaf_rows, block", [(20, 7), (1000, 1000)])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, leaf_rows, block):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    vectors = centres[draw.integers(0, 12, 500)] + 0.3 * draw.normal(size=(500, 8))
    vectors *= draw.uniform(0.5, 1.5, (500, 1))
    vectors[100:200] = vectors[100]  # a hot vector
    rows = [(i, int(draw.integers(0, 4)), [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    rows[10] = (10, None, rows[10][2])
    rows[20] = (20, 1, None)
    rows[30] = (30, 1, [None, *rows[30][2][1:]])
    rows[31] = (31, 1, [math.nan, *rows[31][2][1:]])
    rows[32] = (32, 1, [-math.inf, *rows[32][2][1:]])
    rows += [(None, 1, rows[0][2]), (600, 9, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, row int").repartition(5)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows))
    assert found.count() > 300


def test_only_the_best_of_all_tasks_are_collected(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    most, first = [], negatives._first
    monkeypatch.setattr(negatives, "_first", lambda found, k: most.append(np.bincount(found[:, 0]).max() - k) or first(found, k))
    vectors = np.random.default_rng(6).normal(size=(400, 4))
    table = spark.createDataFrame([(i, i % 3, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).count() > 0
    assert max(most) == 0


def test_hard_negatives_without_usable_rows(spark):
    table = spark.createDataFrame([(1, None, [1.0]), (2, 3, None)], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(table, F.col("vec_id") == 1).isEmpty()
    lonely = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(lonely, F.col("vec_id") == 1).isEmpty()
    assert negatives.hard_negatives(lonely, F.col("vec_id") == 2).isEmpty()


def test_whole_subtrees_are_left_out():
    draw = np.random.default_rng(3)
    rows = np.concatenate([c + draw.normal(size=(200, 4)) for c in 200 * np.concatenate((np.eye(4), -np.eye(4)))])
    tree = negatives.Tree(1000.0, [], [], [])
    tree.levels = negatives.split_points(tree.lifted(rows[::5]), 2)
    leaf, distances = tree.leaves(tree.lifted(rows))
    spans = pd.DataFrame(np.column_stack((leaf, *distances))).groupby(0).agg(["min", "max"])
    spans.columns = [f"{'near' if f == 'min' else 'far'}{c - 1}" for c, f in spans.columns]
    negatives._store_ranges(tree, spans.reset_index(names="leaf").astype({"leaf": int}), 2)
    query = tree.lifted(rows[:1])
    reached = [n for n in np.unique(leaf) if len(tree.can_hold(n, query, np.zeros(1), np.full(1, 20.0)))]
    assert leaf[0] in reached and len(reached) <= len(np.unique(leaf)) // 4


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 10, 100, 997])
def test_every_row_has_a_place_of_its_own(spark, rows):
    steps = longest_walk(spark, rows, seed=4)
    placed = spark.range(rows).select(place(F.col("id"), rows, 3, steps, seed=4).alias("p")).select("p.*").collect()
    assert sorted(r.slot * 3 + r.shard for r in placed) == list(range(rows))


def test_shards_are_even_and_the_same_in_every_run(spark):
    docs = [(i, f"text {i}", "s") for i in range(500)] + [(None, None, None)] * 3 + [(7, "text 7", "s")] * 200
    table = spark.createDataFrame(docs, "doc_id long, text string, Slot string")
    first = shuffle_into_shards(table, ["doc_id", "text"], 8)
    assert first.columns == ["doc_id", "text", "shard", "slot"]
    rows = first.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r[:2] for r in rows) == Counter(d[:2] for d in docs)
    again = shuffle_into_shards(table.repartition(5), ["doc_id", "text"], 8).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    other = shuffle_into_shards(table, ["doc_id", "text"], 8, seed=1).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, rows))
    assert shuffle_into_shards(table.limit(0), ["doc_id"], 8).isEmpty()


def test_written_shards_keep_the_order_of_slots(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    write_shards(table, f"{tmp_path}/shards", ["doc_id"], 3)
    for shard in range(3):
        slots = [r.slot for r in spark.read.parquet(f"{tmp_path}/shards/shard={shard}").coalesce(1).select("slot", F.input_file_name().alias("f"))
                 .withColumn("at", F.monotonically_increasing_id()).orderBy("f", "at").collect()]
        assert slots == list(range(100))

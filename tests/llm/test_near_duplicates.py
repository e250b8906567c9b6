"""Near-duplicate groups against a brute-force version, signatures against exact similarity."""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqengine.llm import near_duplicates as nd
from dqengine.llm.prefilter import likely_in, without


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), smallest[find(i)], smallest[find(i)] == doc_id) for i, (doc_id, _) in enumerate(rows))


def made_up_documents():
    """Texts made for the test: families of edited copies, exact copies, short and blank texts."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    texts = ["", None, " \n\t", "one", "ONE", "one two three four", "One two\nthree four", "one two three four five", "w " * 400]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [256, 4])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd._salt, "__defaults__", (block,))
    monkeypatch.setattr(nd, "SHARED", 1)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size int")
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, nd.drop_near_duplicates(docs).collect()), key=str) == sorted(
        [(1, "A b c d e f"), (None, "a b c d e f"), (5, None), (6, "")], key=str)


def test_texts_that_share_a_doc_id_are_judged_one_by_one(spark):
    rows = [(1, "a b c d e f", 1), (2, "a b c d e f", 2), (2, "quite another text than that", 3), (3, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    assert sorted(r.row for r in nd.drop_near_duplicates(docs).collect()) == [1, 3, 4]


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    rows = [(1, "a b c d e f g h i j k l m n o p")] * 300 + [(2, "a b c d e f g h i j k l m n o q"), (3, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    blocks = []
    compare = nd._compare
    monkeypatch.setattr(nd, "_compare", lambda members, sets: blocks.append((members.count(), sets.count())) or compare(members, sets))
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == {(1, 12, 1, True), (2, 12, 1, False), (3, 1, 3, True)}
    assert blocks[0][1] == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).collect() == []
    assert nd.drop_near_duplicates(docs).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    for size in (40, 400):
        agree = []
        for _ in range(60):
            a = rng.integers(0, 1 << 63, size).astype(np.uint64)
            b = np.concatenate((a[size // 5:], rng.integers(0, 1 << 63, size // 5).astype(np.uint64)))
            x, y = nd.signatures([np.unique(a), np.unique(b)])
            agree.append((x == y).mean())
        kept = size - size // 5
        assert abs(np.mean(agree) - kept / (2 * size - kept)) < 0.02


def test_prefilter_keeps_every_wanted_row(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "k")
    kept = {r.k for r in likely_in(rows, "k", rows.where("k % 100 = 0")).collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 400


def test_without_takes_only_the_named_rows(spark):
    rows = spark.range(30_000).selectExpr("id as k", "'x' as row", "if(id % 7 = 0, null, cast(id as string)) as name")
    gone = rows.where("k % 10 = 0 and name is not null").select("name")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/without"
    left = without(rows, F.col("name"), gone, path)
    assert left.columns == rows.columns
    assert sorted(r.k for r in left.collect()) == [i for i in range(30_000) if i % 10 or i % 7 == 0]

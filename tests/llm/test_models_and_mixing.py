"""Source mixing, subword lattice, language model and classifiers on small made-up rows."""
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dqengine.llm.language_model import score_documents
from dqengine.llm.lattice import SpellingLattice, normalised
from dqengine.llm.mixing import counted, mix
from dqengine.llm.quality import quality
from dqengine.llm.token_counts import token_counts
from dqengine.llm.toxicity import drop_toxic, toxicity

PIECES = normalised({"▁": -3.0, "▁a": -1.0, "a": -2.0, "b": -2.0, "ab": -1.5, "▁ab": -2.5, "ba": -2.0, "aba": -3.0})


def spellings(word):
    """(score, pieces) of every way to spell a word with PIECES."""
    if not word:
        return [(0.0, 0)]
    return [(PIECES[word[:n]] + s, k + 1) for n in range(1, len(word) + 1) if word[:n] in PIECES for s, k in spellings(word[n:])]


def test_lattice_sums_and_maximises_over_all_spellings():
    rng = random.Random(1)
    words = {"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(80)}
    lattice = SpellingLattice(PIECES)
    sums, lengths = lattice.marginals(words), lattice.lengths(words)
    for word in words:
        ways = spellings("▁" + word)
        assert sums[word] == pytest.approx(math.log(sum(math.exp(s) for s, _ in ways)))
        best = max(s for s, _ in ways)
        assert lengths[word] in {k for s, k in ways if s > best - 1e-9}
    assert lattice.lengths(["é"]) == {"é": 3} and sum(lattice.pieces(["ab"]).values()) == lengths.get("ab", lattice.lengths(["ab"])["ab"])


def test_token_counts_cover_odd_rows(spark):
    docs = spark.createDataFrame([(1, "ab ab\nab"), (2, None), (None, " "), (3, "ab " * 5000)], "doc_id long, text string")
    one = SpellingLattice(PIECES).lengths(["ab"])["ab"]
    assert {tuple(r) for r in token_counts(docs, PIECES).collect()} == {(1, 3, 3 * one), (2, 0, 0), (None, 0, 0), (3, 5000, 5000 * one)}


def test_language_model_base_is_exact_and_score_is_a_distribution(spark, monkeypatch):
    monkeypatch.setattr("dqengine.llm.language_model.HEAD", 2)
    rows = [(1, "ab AB a", True), (2, "ab ba", True), (3, "ab abab", False), (4, None, False), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
    found = {r.doc_id: r for r in score_documents(docs, PIECES, F.col("trains")).collect()}
    counts = Counter(w for _, t, trains in rows if trains is not False for w in [*(t or "").lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text, _ in rows:
        words = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert found[4].score >= math.log10((counts["\n"] - 0.75) / total) and found[3].score < found[2].score
    assert score_documents(docs.where("false"), PIECES, F.col("trains")).collect() == []


def test_language_model_sums_the_spellings_of_seen_words_too(spark):
    docs = spark.createDataFrame([(1, "ab " * 50 + "ba"), (2, "ab"), (3, "ab ab"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_documents(docs, PIECES, F.lit(True)).collect()}
    pieces = normalised({**PIECES, "▁\n": max(PIECES.values())})
    words = {"ab": 53, "ba": 1, "\n": 4}
    seen = SpellingLattice(pieces).pieces(words, words)
    lattice = SpellingLattice(normalised({p: math.log(seen[p] + 0.1) for p in pieces}))
    expected = {w: s / math.log(10) for w, s in lattice.marginals(words).items()}
    assert found[4] == pytest.approx(expected["\n"])
    assert found[2] == pytest.approx(expected["ab"] + expected["\n"]) and found[3] == pytest.approx(2 * expected["ab"] + expected["\n"])


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choices(["a", "b", "c", None], [60, 20, 15, 5])[0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size, weight = Counter(), {"a": 1, "b": 2, "c": 3, None: 1}
    for _, text, source in rows:
        size[source] += len(text.split())
    target, above = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in above)
        share = {s: weight[s] / sum(w for t, w in weight.items() if t not in above) for s in size if s not in above}
        target = {s: 3.0 * size[s] if s in above else left * share[s] for s in size}
        new = {s for s in size if target[s] > 3 * size[s]}
        if not new:
            break
        above |= new
    found = counted(docs).select("row.*", "copies", "target").collect()
    taken = Counter()
    for row in found:
        assert 0 <= row.copies <= 3 and row.target == pytest.approx(target[row.source])
        taken[row.source] += row.copies * len(row.text.split())
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) < 40 for s in size)
    again = Counter(r.doc_id for r in mix(docs).collect())
    assert again == Counter({r.doc_id: r.copies for r in found if r.copies})
    assert mix(docs.where("false")).collect() == []


def test_worth_sets_the_chances_within_a_source(spark):
    rows = [(i, "w " * (5 + i % 7), "a" if i % 4 else "b", [0.25, 0.5, 1.0, None][i % 5 % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    entries, runs = Counter(), 3
    for seed in range(runs):
        found = counted(docs, weights, F.col("copies"), seed).select("row.*", F.col("copies").alias("n"), "target").collect()
        taken = {r.source: (sum(x.n * len(x.text.split()) for x in found if x.source == r.source), r.target) for r in found}
        assert all(abs(words - target) < 12 for words, target in taken.values())
        for r in found:
            assert 0 <= r.n <= 3
            entries[r.source, r.copies or 1.0] += r.n
    size = Counter((source, worth or 1.0) for _, _, source, worth in rows)
    mean = {group: entries[group] / n / runs for group, n in size.items()}
    # Source a gets a sample with chances in proportion to worth; in b the most worthy stop at three copies.
    assert mean["a", 0.25] == pytest.approx(mean["a", 1.0] / 4, rel=0.12) and mean["a", 0.5] == pytest.approx(mean["a", 1.0] / 2, rel=0.12)
    assert mean["b", 1.0] == 3 and mean["b", 0.25] == pytest.approx(mean["b", 0.5] / 2, rel=0.12)


def test_mix_with_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 1, 2, 3) for i in range(20)],
                                 "doc_id long, text string, source string, _copies int, target int, key int")
    assert mix(docs).columns == docs.columns and mix(docs).count() == 20


def labelled(spark):
    """Made-up sentences; invented words stand for mild and strong abuse, and repeated words for junk."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        words = rng.choices([f"w{k}" for k in range(200)], k=rng.randint(5, 60))
        kind = rng.choice(["good", "good", "mild", "strong", "junk"])
        if kind in ("mild", "strong"):
            words.insert(rng.randrange(len(words)), {"mild": "grumf", "strong": "zorgl"}[kind])
        rows.append((i, " ".join(["junk"] * 30 if kind == "junk" else words), int(kind == "mild"), int(kind in ("mild", "strong")), {"junk": 0, "good": 2}.get(kind, 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, mild int, any int, grade int")


def test_classifier_chain_on_held_out_documents(spark):
    data = labelled(spark)
    docs = data.select("doc_id", "text").union(spark.createDataFrame([(9999, None), (None, "")], "doc_id long, text string"))
    labels = data.where("doc_id < 1000").select("doc_id", "mild", "any")
    found = {r.doc_id: r for r in toxicity(docs, labels, ["mild", "any"]).collect()}
    unseen = data.where("doc_id >= 1000").collect()
    assert sum(found[r.doc_id].toxic == bool(r.any) for r in unseen) > 0.97 * len(unseen)
    assert sum((found[r.doc_id].p_mild > 0.5) == bool(r.mild) for r in unseen) > 0.97 * len(unseen)
    assert not found[9999].toxic and not found[None].toxic
    assert drop_toxic(docs, labels, ["mild", "any"]).columns == ["doc_id", "text"]
    assert drop_toxic(docs, labels.where("false"), ["mild", "any"]).count() == docs.count()


def test_grades_on_held_out_documents(spark):
    data = labelled(spark)
    found = {r.doc_id: r for r in quality(data, data.where("doc_id < 1000").select("doc_id", "grade"), keep_from=2).collect()}
    unseen = data.where("doc_id >= 1000").collect()
    assert sum(abs(found[r.doc_id].expected_grade - r.grade) < 0.5 for r in unseen) > 0.95 * len(unseen)
    assert sum(found[r.doc_id].kept == (r.grade == 2) for r in unseen) > 0.95 * len(unseen)
    assert not any(r.kept for r in quality(data, data.where("false").select("doc_id", "grade"), keep_from=1).collect())

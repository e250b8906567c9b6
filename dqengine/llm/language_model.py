"""Probability of documents under a model that spells every word with the pieces of a subword vocabulary.

A word's probability is the sum over all its spellings, each weighted by the probabilities of its pieces. The
pieces are those of an existing vocabulary; their probabilities start from the vocabulary's scores and are set by
how the words of the training documents are spelled best, each word as often as it occurs. Words never seen are
scored in the same way. Words are compared with A-Z lower-cased. Each document ends with an end token, which is
a piece of its own.

Up to HEAD of the most frequent words are sent to every task. The others, none of them frequent, are joined to the
table of words, so no key is hot and no table has to fit in one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.llm.lattice import MARK, SpellingLattice, normalised
from dqengine.llm.shingles import blocks
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

HEAD = 100_000
HEAD_LENGTH = 64
END = "\n"

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: str | None) -> list[str]:
    """The words of a text, A-Z lower-cased, and the end token."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return [*b" ".join(words).decode("utf-8", "surrogatepass").split(" "), END] if words else [END]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for trains, part in pdf.groupby("trains"):
            texts = part["text"].tolist()
            for first, end in blocks(texts, 1 << 24):
                counts: Counter[str] = Counter()
                for text in texts[first:end]:
                    counts.update(tokens(text))
                yield pd.DataFrame({"word": list(counts), "count": list(counts.values())}).assign(trains=trains)


def _word_table(docs: DataFrame, scores: dict[str, float], path: str) -> DataFrame:
    """(word, count, spelled): each word's count in training documents and its log10 lattice probability."""
    counted = docs.select("text", "trains").mapInPandas(_count_words, "word string, count long, trains boolean")
    words = write_and_read(counted.groupBy("word").agg(F.sum(F.when(F.col("trains"), F.col("count")).otherwise(0)).alias("count")),
                           f"{path}/counts")

    scores = normalised({**scores, MARK + END: max(scores.values())})

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, counts = SpellingLattice(scores), Counter()
        for pdf in batches:
            counts.update(lattice.pieces(pdf["word"], dict(zip(pdf["word"], pdf["count"].tolist(), strict=True))))
        if counts:
            yield pd.DataFrame({"piece": list(counts), "n": list(counts.values())})

    # Bounded by the vocabulary: only its pieces count.
    used = words.where("count > 0").mapInPandas(spell, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    known = docs.sparkSession.createDataFrame([(p,) for p in scores], "piece string")
    seen = {r.piece: r.n for r in used.join(known, "piece", "left_semi").collect()}
    trained = normalised({p: math.log(seen.get(p, 0) + 0.1) for p in scores})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = SpellingLattice(trained)
        for pdf in batches:
            if pdf.empty:
                continue
            words = pdf["word"].tolist()
            spelled = lattice.marginals(words)
            yield pd.DataFrame({"word": words, "count": pdf["count"].tolist(), "spelled": [spelled[w] / math.log(10) for w in words]})

    return write_and_read(words.mapInPandas(weigh, "word string, count long, spelled double"), f"{path}/words")


def _scored(words: DataFrame) -> tuple[DataFrame, int]:
    """(word, known, base, score) with log10 probabilities, and the number of training tokens."""
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    base = F.log10((F.col("count") + 1) / float(total + distinct + 1))
    return words.select("word", (F.col("count") > 0).cast("long").alias("known"), "count", base.alias("base"), F.col("spelled").alias("score")), total


def _frequent(words: DataFrame) -> DataFrame:
    """At most HEAD short words, all more frequent than the other short ones, cut by steps of their count."""
    step = F.floor(F.log2(F.col("count") + 1) * 8)
    short = words.where((F.length("word") <= HEAD_LENGTH) & (F.col("count") > 0))
    held, least = 0, None
    for row in sorted(short.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect(), key=lambda r: -r.step):
        held += row.n
        if held > HEAD:
            break
        least = row.step
    return short.where(F.lit(False) if least is None else step >= least)


def score_documents(docs: DataFrame, scores: dict[str, float], trains: Column) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score) for each row of docs (doc_id, text).

    trains says which rows the model learns from; null counts as yes. score is the log10 probability of the
    text, and base_score that of a plain word model with add-one smoothing. n_known counts tokens seen in
    training. A null or blank text is only its end token. Other columns are ignored.
    """
    path = output_dir(docs.sparkSession, "language_model")
    docs = docs.select("doc_id", "text", F.coalesce(trains, F.lit(True)).alias("trains"))
    words, total = _scored(_word_table(docs, scores, path))
    words = write_and_read(words, f"{path}/scored")
    head = _frequent(words).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(head["word"], zip(head["known"], head["base"], head["score"], strict=True), strict=True)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, row = shared.value, TaskContext.get().partitionId() << 33
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for doc_id, text, trains in zip(pdf["doc_id"], pdf["text"], pdf["trains"], strict=True):
                counts = Counter(tokens(text))
                known, base, score, rare, n = 0, 0.0, 0.0, {}, 0
                for word, k in counts.items():
                    n += k
                    if found := head.get(word):
                        known += k * found[0]
                        base += k * found[1]
                        score += k * found[2]
                    else:
                        rare[word] = k
                row += 1
                rows.append((row, doc_id, trains, n, known, base, score, list(rare), list(rare.values())))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "trains", "n_tokens", "known", "base", "score", "rare", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = write_and_read(docs.mapInPandas(look_up, f"row long, doc_id {kind}, trains boolean, n_tokens long, known long, base double, "
                                                     "score double, rare array<string>, times array<long>"), f"{path}/found")
    rare = found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("n")))).join(words, "word").groupBy("row").agg(
        F.sum(F.col("n") * F.col("known")).alias("more_known"), F.sum(F.col("n") * F.col("base")).alias("more_base"),
        F.sum(F.col("n") * F.col("score")).alias("more_score"))
    return found.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "trains", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))

"""Ranked lexical search: the best documents for each query by weighted terms.

Terms are runs of digits, letters a-z (A-Z are lower-cased) and all characters beyond ASCII. A term weighs more
the fewer documents have it, and its repeats in a document count for less and less, sooner in long documents.
All scores are whole numbers, so the order never depends on rounding.

The documents become segments: for each query term, the documents that have it and how often. Each segment
answers a query term at a time, rarest first, with an accumulator for every document met. Once all terms still to
come could not lift a new document to the k-th best score so far, no accumulators are added and the existing
ones are completed exactly. A task carries its k-th best scores from segment to segment, so later ones stop
earlier. The k best of each task are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqengine.llm.decontamination import words
from dqengine.llm.shingles import blocks
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

SEGMENT_CHARS = 1 << 24
QUERY_CHARS = 1 << 22
NO_ID = (1 << 63) - 1

_SEGMENT = "ids array<long>, lengths array<long>, terms array<int>, found array<int>, docs array<int>, counts array<int>"


class _Numbers(dict):
    """Term numbers; all terms that no query has share the number -1."""

    def __missing__(self, term: bytes) -> int:
        return -1


class Postings(NamedTuple):
    """What each term adds to the scores of a segment's documents."""

    starts: np.ndarray
    docs: np.ndarray
    gains: np.ndarray
    most: np.ndarray


def segment(texts: Sequence[str | None], numbers: dict[bytes, int]) -> dict[str, np.ndarray]:
    """Length of each text in terms, and by query term the texts that have it with their counts."""
    found = [np.fromiter(map(numbers.__getitem__, words(t)), np.int64) for t in texts]
    lengths = np.array([len(f) for f in found], np.int64)
    term = np.concatenate(found) if found else np.empty(0, np.int64)
    at, counts = np.unique((term * len(texts) + np.repeat(np.arange(len(texts)), lengths))[term >= 0], return_counts=True)
    terms, with_term = np.unique(at // max(1, len(texts)), return_counts=True)
    return {"lengths": lengths, "terms": terms, "found": with_term, "docs": at % max(1, len(texts)), "counts": counts}


def best_in_segment(query: np.ndarray, postings: Postings, size: int, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that can be among the k best. query lists the segment's terms, rarest first.

    reached is a score that k documents elsewhere have already.
    """
    score = np.zeros(size, np.int64)
    to_come = int(postings.most[query].sum())
    highest, adding = 0, True
    for term in query:
        if adding and to_come < max(highest, reached):
            kth = int(np.partition(score, -k)[-k]) if size >= k else 0
            adding = to_come >= max(kth, reached)
        part = slice(postings.starts[term], postings.starts[term + 1])
        docs, gains = postings.docs[part], postings.gains[part]
        if not adding:
            held = score[docs] > 0
            docs, gains = docs[held], gains[held]
        score[docs] += gains
        if len(docs):
            highest = max(highest, int(score[docs].max()))
        to_come -= int(postings.most[term])
    least = max(1, reached, int(np.partition(score, -k)[-k]) if size >= k else 1)
    docs = np.flatnonzero(score >= least)
    return docs, score[docs]


def _search(batches: Iterator[pd.DataFrame], queries: list[tuple[object, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int,
            k: int) -> Iterator[pd.DataFrame]:
    best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i in range(len(queries))}
    place = np.full(len(weights), -1)
    for pdf in batches:
        for row in pdf.itertuples():
            if not len(row.terms):
                continue
            spread = 10 + 90 * row.lengths * n_docs // n_terms
            counts, starts = row.counts.astype(np.int64), np.concatenate(([0], np.cumsum(row.found)))
            gains = np.repeat(weights[row.terms], row.found) * (1_000_000_000 * counts // (1000 * counts + 8 * spread[row.docs]))
            postings = Postings(starts, row.docs, gains, np.maximum.reduceat(gains, starts[:-1]))
            place[row.terms] = np.arange(len(row.terms))
            for i, (_, terms) in enumerate(queries):
                here = place[terms]
                here = here[here >= 0]
                if not len(here):
                    continue
                ids, scores = best[i]
                docs, more = best_in_segment(here, postings, len(row.ids), k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate((ids, row.ids[docs])), np.concatenate((scores, more))
                first = np.lexsort((ids, -scores))[:k]
                best[i] = ids[first], scores[first]
            place[row.terms] = -1
    for i, (item_id, _) in enumerate(queries):
        yield pd.DataFrame({"item_id": [item_id] * len(best[i][0]), "doc_id": best[i][0], "score": best[i][1]})


def _segments(docs: DataFrame, numbers: _Numbers, path: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].tolist()
            for first, end in blocks(texts, SEGMENT_CHARS):
                made = segment(texts[first:end], shared.value)
                yield pd.DataFrame({"ids": [pdf["doc_id"].to_numpy(np.int64)[first:end]], **{name: [part] for name, part in made.items()}})

    return write_and_read(docs.mapInPandas(build, _SEGMENT), path)


def _search_block(docs: DataFrame, items: list[tuple[object, list[str]]], id_type: str, k: int, path: str) -> DataFrame:
    """The k best documents of each of a bounded number of queries."""
    of = [(item_id, sorted({w for text in texts for w in words(text)})) for item_id, texts in items]
    numbers = _Numbers((term, i) for i, term in enumerate(sorted({t for _, terms in of for t in terms})))
    segments = _segments(docs, numbers, path)
    total = segments.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))),
                         F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = total[0] or 0, total[1] or 1
    having = np.zeros(len(numbers), np.int64)
    for r in segments.select(F.inline(F.arrays_zip("terms", "found"))).groupBy("terms").agg(F.sum("found").alias("n")).collect():
        having[r["terms"]] = r["n"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    queries = []
    for item_id, terms in of:
        own = np.array([numbers[t] for t in terms], np.int64)
        queries.append((item_id, own[np.argsort(having[own], kind="stable")]))
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))
    return segments.mapInPandas(lambda batches: _search(batches, *shared.value, n_docs, n_terms, k), f"item_id {id_type}, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best rows of docs (doc_id, text) for each of queries (item_id, text).

    Only scores above 0 count, and equal scores come by ascending doc_id. Null and blank texts have no terms.
    Rows that share an item_id are one query with the terms of all. Rows of docs that repeat a doc_id are ranked
    one by one, and those without doc_id come last among equal scores. Other columns are ignored.

    Queries go to the tasks in blocks of about QUERY_CHARS characters, which bounds what a task holds. Each
    block is answered in full from all documents.
    """
    path = output_dir(docs.sparkSession, "lexical_search")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    texts = queries.select("item_id", "text").where("text is not null").distinct()
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = max(1, -(-size // QUERY_CHARS))
    found = None
    for block in range(count):
        items: dict[object, list[str]] = {}
        for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).collect():
            items.setdefault(r["item_id"], []).append(r["text"])
        part = _search_block(docs, list(items.items()), queries.schema["item_id"].dataType.simpleString(), k, f"{path}/{block}")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")

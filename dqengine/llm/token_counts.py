"""Number of subword tokens in each document under a unigram vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

from dqengine.llm.lattice import SpellingLattice
from dqengine.llm.shingles import blocks

_REMEMBERED = 500_000


class Counter:
    """Token counts of texts, remembering the counts of words between calls."""

    def __init__(self, scores: dict[str, float]):
        self.lattice = SpellingLattice(scores)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text; words are separated by spaces and the controls tab to carriage return."""
        words = [split_words(t) for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = {w for of in words for w in of if w not in self.known}
        self.known.update(self.lattice.lengths(new))
        return [(len(of), sum(map(self.known.__getitem__, of))) for of in words]


def split_words(text: str | None) -> list[str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return b" ".join(words).decode("utf-8", "surrogatepass").split(" ") if words else []


@lru_cache(maxsize=1)
def _counter(scores: tuple[tuple[str, float], ...]) -> Counter:
    return Counter(dict(scores))


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of docs (doc_id, text; other columns are ignored).

    scores maps pieces to log probabilities. A document's words come from its whole text and are spelled with
    the most probable pieces. Null and blank texts have no words and no tokens. Nothing is shuffled: a task
    scores each distinct word it meets once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for pdf in batches:
            texts = pdf["text"].tolist()
            for first, end in blocks(texts, 1 << 22):
                counts = counter.count(texts[first:end])
                yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[first:end].array, "n_words": [c[0] for c in counts], "n_tokens": [c[1] for c in counts]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_words long, n_tokens long")

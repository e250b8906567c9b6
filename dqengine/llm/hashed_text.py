"""Hashed features of whole texts and the linear weights trained on them.

A text's features are its distinct words, hashed to WIDTH places, and a few measures of its form (variety of
words, capitals, digits, signs, word length), each as one of sixteen steps. A model is a weight per place.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.llm.shingles import blocks, word_hashes

WIDTH = 1 << 18
STEPS = 16
MEASURES = ("variety", "capitals", "digits", "signs", "word length")
_FIRST = WIDTH - STEPS * len(MEASURES)

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SIGNS = bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


@dataclass
class Features:
    """Feature places of several texts, one text after another; starts has one more entry for the end."""

    places: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of each text's features."""
        total = np.concatenate(([0.0], np.cumsum(weights[self.places])))
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For each place, the sum of the values of the texts that have it."""
        return np.bincount(self.places, np.repeat(values, np.diff(self.starts)), WIDTH)

    def take(self, rows: np.ndarray) -> Features:
        return Features.of([self.places[self.starts[i]:self.starts[i + 1]] for i in rows])

    def only(self, kept: np.ndarray) -> Features:
        """The same texts with only those features whose place is marked in `kept`."""
        stays = kept[self.places]
        return Features(self.places[stays], np.concatenate(([0], np.cumsum(stays)))[self.starts])

    def telling(self, classes: np.ndarray, least: float = 20.0) -> np.ndarray:
        """Marks the places whose texts differ from the rest in their share of a class, by a chi-squared test.

        Most words of a large vocabulary are too rare to tell anything and would only add noise to a score.
        """
        has = self.spread(np.ones(len(self)))
        kept = np.zeros(WIDTH, bool)
        for value in np.unique(classes):
            share = (classes == value).mean()
            spread = has * share * (1 - share) * (1 - has / (len(self) + 1)) + 1e-9
            kept |= (self.spread((classes == value).astype(float)) - has * share) ** 2 / spread > least
        return kept

    @staticmethod
    def of(rows: Sequence[np.ndarray]) -> Features:
        places = np.concatenate(rows) if len(rows) else np.empty(0, np.int64)
        return Features(places.astype(np.int64), np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64))


def features(texts: Sequence[str | None]) -> Features:
    """Features of whole texts; null and blank texts have none."""
    rows = []
    for first, end in blocks(texts):
        part = texts[first:end]
        words, owner = word_hashes(part)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        for text, a, b in zip(part, cuts[:-1], cuts[1:], strict=True):
            if a == b:
                rows.append(np.empty(0, np.int64))
                continue
            own = np.unique(words[a:b] % np.uint64(_FIRST)).astype(np.int64)
            data = text.encode("utf-8", "surrogatepass")
            size = len(data)
            share = [len(own) / (b - a), *((size - len(data.translate(None, kind))) / size for kind in (_CAPITALS, _DIGITS, _SIGNS)),
                     min(1.0, size / (b - a) / 32)]
            steps = [min(STEPS - 1, int(s ** 0.5 * STEPS)) for s in share]
            rows.append(np.concatenate((own, _FIRST + np.arange(len(MEASURES)) * STEPS + steps)))
    return Features.of(rows)


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 200, rate: float = 0.3) -> np.ndarray:
    """Minimise a convex loss from its gradient, each weight with its own step size (AdaGrad with momentum)."""
    weights, speed, seen = start.copy(), np.zeros_like(start), np.full_like(start, 1e-8)
    for _ in range(steps):
        slope = gradient(weights)
        seen += slope * slope
        speed = 0.8 * speed - rate * slope / np.sqrt(seen)
        weights += speed
    return weights


def training_sample(docs: DataFrame, labels: DataFrame, columns: list[str], most: int) -> tuple[Features, np.ndarray]:
    """Features and label values of at most `most` labelled documents, chosen by a hash of their id.

    Rows with a null id or a null label are left out. The chosen labels are few enough to send to every task,
    so the texts are read where they lie and only their features travel.
    """
    known = labels.select("doc_id", *columns).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), *columns).limit(most).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", *columns)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = features(pdf["text"].tolist())
            places = [found.places[a:b].astype("<i4").tobytes() for a, b in zip(found.starts[:-1], found.starts[1:], strict=True)]
            yield pdf[["doc_id", *columns]].assign(places=places)

    fields = ", ".join(f"{c} double" for c in columns)
    sample = rows.mapInPandas(extract, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}, places binary").toPandas()
    sample = sample.sort_values(["doc_id", *columns, "places"], ignore_index=True)
    return Features.of([np.frombuffer(p, "<i4") for p in sample["places"]]), sample[columns].to_numpy(float)


def fold_of(n: int, folds: int) -> np.ndarray:
    """A fixed fold for each of n rows."""
    return np.array([zlib.crc32(str(i).encode()) % folds for i in range(n)], int)

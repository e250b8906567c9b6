"""Document quality from graded ratings by ordinal regression.

All grades share one weight vector over the hashed text. Ordered thresholds cut the document's score into
grades: the probability of a grade above k is the logistic function of score minus threshold k. Selection
uses the expected grade or the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dqengine.llm.hashed_text import WIDTH, Features, descend, features, training_sample

MOST_LABELLED = 12_000
PENALTY = 0.02


@dataclass
class Grader:
    """Weights of the text's features and the ascending thresholds between the grades 0, 1, 2, ..."""

    text: np.ndarray
    thresholds: np.ndarray

    def above(self, found: Features) -> np.ndarray:
        """For each text, the probabilities of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(-np.clip(found.sums(self.text)[:, None] - self.thresholds, -30, 30)))

    @staticmethod
    def fit(found: Features, grades: np.ndarray) -> Grader:
        """Maximum likelihood with a penalty on large weights. Thresholds are a first one and positive gaps."""
        top = int(grades.max())
        found = found.only(found.telling(grades))
        rows = np.arange(len(grades))

        def unpack(w: np.ndarray) -> Grader:
            return Grader(w[:WIDTH], np.cumsum(np.concatenate((w[WIDTH:WIDTH + 1], np.exp(w[WIDTH + 1:])))))

        def gradient(w: np.ndarray) -> np.ndarray:
            model = unpack(w)
            above = np.column_stack((np.ones(len(grades)), model.above(found), np.zeros(len(grades))))
            slope = above * (1 - above)
            upper, lower = above[rows, grades], above[rows, grades + 1]
            likely = np.maximum(upper - lower, 1e-9)
            by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / likely
            by_threshold = np.zeros((len(grades), top + 2))
            by_threshold[rows, grades] += slope[rows, grades] / likely
            by_threshold[rows, grades + 1] -= slope[rows, grades + 1] / likely
            tail = np.cumsum(by_threshold.sum(axis=0)[1:-1][::-1])[::-1]
            tail[1:] *= np.exp(w[WIDTH + 1:])
            return np.concatenate((found.spread(by_score) + PENALTY * w[:WIDTH], tail))

        reached = np.array([((grades > k).sum() + 0.5) / (len(grades) + 1) for k in range(top)])
        cuts = -np.log(reached / (1 - reached))
        start = np.concatenate((np.zeros(WIDTH), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.05))))
        return unpack(descend(gradient, start))


def quality(docs: DataFrame, ratings: DataFrame, keep_from: int, threshold: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, p_keep, kept) for each row of docs (doc_id, text; other columns are ignored).

    ratings has doc_id and a whole-numbered grade from 0. p_keep is the probability of a grade of at least
    keep_from, and kept says whether it reaches the threshold. At most MOST_LABELLED ratings are used for
    training. Null and blank texts have grade 0 and are not kept. Without ratings above 0 every document has
    grade 0.
    """
    found, grades = training_sample(docs, ratings, ["grade"], MOST_LABELLED)
    model = Grader.fit(found, grades[:, 0].astype(int)) if len(found) and grades.max() > 0 else None
    shared = docs.sparkSession.sparkContext.broadcast(model and Grader(model.text.astype(np.float32), model.thresholds))

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            own = features(pdf["text"].tolist())
            above = shared.value.above(own) if shared.value else np.zeros((len(pdf), 1))
            above[np.diff(own.starts) == 0] = 0
            keep = above[:, keep_from - 1] if keep_from <= above.shape[1] else np.zeros(len(pdf))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "expected_grade": above.sum(axis=1), "p_keep": keep, "kept": keep >= threshold})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(grade, f"doc_id {kind}, expected_grade double, p_keep double, kept boolean")

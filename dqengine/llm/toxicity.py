"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each is a logistic regression on the hashed text and on the
probabilities of the categories before it, so a later category can build on or be ruled out by earlier ones.
In training those probabilities come from models that did not see the document (out-of-fold), as they would
for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.llm.hashed_text import WIDTH, Features, descend, features, fold_of, training_sample
from dqengine.llm.prefilter import text_key, without
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

MOST_LABELLED = 12_000
FOLDS = 3
PENALTY = 0.02


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Link:
    """One category's model: weights of the text's features, of the earlier categories, and a constant."""

    text: np.ndarray
    earlier: np.ndarray
    constant: float

    def chance(self, found: Features, earlier: np.ndarray) -> np.ndarray:
        return _chance(found.sums(self.text) + earlier @ self.earlier + self.constant)

    @staticmethod
    def fit(found: Features, earlier: np.ndarray, is_so: np.ndarray) -> Link:
        n, k = len(found), earlier.shape[1]
        found = found.only(found.telling(is_so)) if n else found

        def gradient(w: np.ndarray) -> np.ndarray:
            off = Link(w[:WIDTH], w[WIDTH:WIDTH + k], w[-1]).chance(found, earlier) - is_so
            return np.concatenate((found.spread(off) + PENALTY * w[:WIDTH], earlier.T @ off + PENALTY * w[WIDTH:WIDTH + k], [off.sum()]))

        start = np.zeros(WIDTH + k + 1)
        share = (is_so.sum() + 0.5) / (n + 1)
        start[-1] = np.log(share / (1 - share))
        w = descend(gradient, start) if n else start
        return Link(w[:WIDTH], w[WIDTH:WIDTH + k], float(w[-1]))


def train_chain(found: Features, labels: np.ndarray) -> list[Link]:
    """A model for each column of labels (0 or 1), in order."""
    fold = fold_of(len(found), FOLDS)
    earlier = np.zeros((len(found), 0))
    chain = []
    for is_so in labels.T:
        chain.append(Link.fit(found, earlier, is_so))
        if len(chain) == labels.shape[1]:
            break
        unseen = np.zeros(len(found))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(outside):
                unseen[outside] = Link.fit(found.take(inside), earlier[inside], is_so[inside]).chance(found.take(outside), earlier[outside])
        earlier = np.column_stack((earlier, unseen))
    return chain


def chances(chain: list[Link], texts: list[str | None]) -> np.ndarray:
    """Probability of every category for each text; a text without words has none of them."""
    found = features(texts)
    earlier = np.zeros((len(texts), 0))
    for link in chain:
        earlier = np.column_stack((earlier, link.chance(found, earlier)))
    earlier[np.diff(found.starts) == 0] = 0
    return earlier


def _trained(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Link] | None:
    found, known = training_sample(docs, labels, categories, MOST_LABELLED)
    return [Link(m.text.astype(np.float32), m.earlier, m.constant) for m in train_chain(found, known)] if len(found) else None


def _judged(docs: DataFrame, chain: list[Link] | None, categories: list[str], threshold: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            chain = shared.value
            p = chances(chain, pdf["text"].tolist()) if chain else np.zeros((len(pdf), len(categories)))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], **{f"p_{c}": p[:, i] for i, c in enumerate(categories)}, "toxic": p[:, -1] >= threshold})

    fields = "".join(f"`p_{c}` double, " for c in categories)
    return docs.select("doc_id", "text").mapInPandas(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}toxic boolean")


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_<category>..., toxic) for each row of docs (doc_id, text; other columns are ignored).

    labels has doc_id and a 0/1 column for each category, the overall verdict last: toxic says whether its
    probability reaches the threshold. At most MOST_LABELLED labelled documents are used for training. With
    no labels at all nothing is toxic. Null and blank texts are not toxic.
    """
    return _judged(docs, _trained(docs, labels, categories), categories, threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5) -> DataFrame:
    """The rows of docs whose text is not toxic, columns unchanged. Rows are judged by text, whatever their doc_id."""
    path = output_dir(docs.sparkSession, "toxic")
    by_text = docs.select(text_key(F.col("text")).alias("doc_id"), "text")
    toxic = _judged(by_text, _trained(docs, labels, categories), categories, threshold).where("toxic").select("doc_id").distinct()
    return without(docs, text_key(F.col("text")), write_and_read(toxic, f"{path}/texts"), f"{path}/spared")

"""Hard negatives: for an anchor and each of its positives, the nearest rows of other labels that are not too near.

Rows are vectors with a label. An anchor's positives are the nearest rows of its own label; a hard negative has
another label and a similarity to the anchor between a share of the positive's similarity and all of it.
Similarity is the inner product of whole numbers (components times a scale, rounded down), so ties are exact.

All rows stand in a tree that splits space many ways at once: each node has a few split points, and a row goes to
the one nearest to it. A node also stores, for every split point and every child, the smallest and largest
distance between the point and the rows below the child. A search wants rows whose distance from the anchor lies
in a ring. From the anchor's distance to a split point and the stored range follows how near and how far the rows
of a child can be; a child whose rows cannot reach the ring is left out with everything below it. Leaves that
remain are compared row by row, so results are exact.

Split points come from a sample of at most MOST_SAMPLED rows; the ranges cover all rows. To turn inner products
into distances, each vector gets one more component that brings all to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.operators.columns import top_k_per_group
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

WAYS = 16
LEAF_ROWS = 1024
MOST_LEVELS = 3
MOST_SAMPLED = WAYS ** MOST_LEVELS * 8
ANCHOR_BLOCK = 20_000
SLICE = 1024

_LEAF = "leaf long, rows array<long>, ids array<long>, labels array<long>, vectors array<long>"
_FOUND = "query long, row long, id long, score long"


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) of the rows (vec_id, label, embedding) without nulls and non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector")))


def _matrix(vectors: list[np.ndarray] | pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


@dataclass
class Tree:
    """Split points of all inner nodes, and the distance ranges of their children.

    Nodes of a level are numbered from 0, and child c of node n is node n * WAYS + c of the next level. levels[l]
    has the points of each node: (nodes, WAYS, width + 1). near[l] and far[l] have, for each child and each point
    of its node, the distance range: (nodes * WAYS, WAYS).
    """

    length: float
    levels: list[np.ndarray]
    near: list[np.ndarray]
    far: list[np.ndarray]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that brings them to the common length."""
        more = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack((vectors, more))

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Leaf of each lifted vector, and its distances to the split points on the way."""
        node, ways = np.zeros(len(points), np.int64), []
        for level in self.levels:
            distance = np.empty((len(points), WAYS))
            for n in np.unique(node):
                at = np.flatnonzero(node == n)
                distance[at] = _distances(points[at], level[n])
            ways.append(distance)
            node = node * WAYS + distance.argmin(axis=1)
        return node, ways

    def can_hold(self, leaf: int, queries: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """Numbers of the queries whose ring (nearest to farthest) can hold rows of the leaf."""
        left = np.arange(len(queries))
        for i, level in enumerate(self.levels):
            child = leaf // WAYS ** (len(self.levels) - 1 - i)
            distance = _distances(queries[left], level[child // WAYS])
            near, far = self.near[i][child], self.far[i][child]
            at_least = np.maximum(distance - far, near - distance).max(axis=1)
            at_most = (distance + far).min(axis=1)
            left = left[(at_least <= farthest[left]) & (at_most >= nearest[left])]
        return left


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T), 0))


def split_points(sample: np.ndarray, depth: int) -> list[np.ndarray]:
    """Split points of every node: WAYS of the sampled vectors that fall to it, each far from those before it."""
    levels, parts = [], [sample]
    for _ in range(depth):
        points, below = [], []
        for part in parts:
            own = part if len(part) else sample[:1]
            chosen = [0]
            nearest = _distances(own, own[:1])[:, 0]
            while len(chosen) < WAYS:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(own, own[chosen[-1:]])[:, 0])
            points.append(own[chosen])
            child = _distances(part, own[chosen]).argmin(axis=1)
            below += [part[child == c] for c in range(WAYS)]
        levels.append(np.stack(points))
        parts = below
    return levels


def build_tree(rows: DataFrame, path: str) -> tuple[Tree | None, DataFrame]:
    """The tree of rows (id, label, vector), and its leaves as stored blocks of at most about LEAF_ROWS rows."""
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = write_and_read(rows.withColumn("row", F.monotonically_increasing_id()), f"{path}/rows")
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not n:
        return None, rows.sparkSession.createDataFrame([], _LEAF)
    depth = 1
    while depth < MOST_LEVELS and n > LEAF_ROWS * WAYS ** depth:
        depth += 1
    wanted, place = min(MOST_SAMPLED, WAYS ** depth * 8), F.xxhash64("id", "row")
    # Only the lowest hashes are sorted: about twice as many rows as wanted.
    low = rows if n <= 2 * wanted else rows.where(place < -2 ** 63 + 2 ** 65 * wanted // n)
    sample = low.orderBy(place).limit(wanted).select("vector").toPandas()["vector"]
    tree = Tree(float(np.sqrt(longest)), [], [], [])
    tree.levels = split_points(tree.lifted(_matrix(sample, width)), depth)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            leaf, distances = tree.leaves(tree.lifted(_matrix(pdf["vector"], width)))
            yield pdf.assign(leaf=leaf, distances=list(np.column_stack(distances)))

    placed = write_and_read(rows.mapInPandas(assign, "id long, label long, vector array<long>, row long, leaf long, distances array<double>"),
                            f"{path}/placed")
    spans = placed.groupBy("leaf").agg(F.count("*").alias("n"), *[f(F.col("distances")[i]).alias(f"{name}{i}")
                                       for i in range(depth * WAYS) for name, f in (("near", F.min), ("far", F.max))])
    spans = write_and_read(spans, f"{path}/spans")  # one row per leaf
    _store_ranges(tree, spans.toPandas(), depth)
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / LEAF_ROWS)).alias("part")

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"leaf": pdf["leaf"].iloc[:1], "rows": [pdf["row"].to_numpy()], "ids": [pdf["id"].to_numpy()],
                             "labels": [pdf["label"].to_numpy()], "vectors": [_matrix(pdf["vector"], width).astype(np.int64).ravel()]})

    blocks = (placed.drop("distances").join(F.broadcast(spans.select("leaf", "n")), "leaf").withColumn("part", part)
              .groupBy("leaf", "part").applyInPandas(pack, _LEAF))
    return tree, write_and_read(blocks, f"{path}/leaves")


def _store_ranges(tree: Tree, spans: pd.DataFrame, depth: int) -> None:
    """Merge the leaves' distance ranges into those of every child above them."""
    leaf = spans["leaf"].to_numpy()
    for i in range(depth):
        near, far = np.full((WAYS ** (i + 1), WAYS), np.inf), np.full((WAYS ** (i + 1), WAYS), -np.inf)
        child = leaf // WAYS ** (depth - 1 - i)
        np.minimum.at(near, child, spans[[f"near{i * WAYS + w}" for w in range(WAYS)]].to_numpy())
        np.maximum.at(far, child, spans[[f"far{i * WAYS + w}" for w in range(WAYS)]].to_numpy())
        tree.near.append(near)
        tree.far.append(far)


@dataclass
class Queries:
    """Searches for the k best rows with a score from `least` to `most`, of the same label or of another."""

    vectors: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same: bool
    k: int

    def rings(self, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lifted vectors, and the distances that the allowed scores stand for."""
        size = (self.vectors ** 2).sum(axis=1) + tree.length ** 2
        return (np.column_stack((self.vectors, np.zeros(len(self.rows)))),
                np.sqrt(np.maximum(size - 2 * (self.most + 1), 0)), np.sqrt(np.maximum(size - 2 * (self.least - 1), 0)))


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Of the rows (query, row, id, score), the k best of each query."""
    found = found[np.lexsort((found[:, 1], found[:, 2], -found[:, 3], found[:, 0]))]
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < k]


def _search_leaves(batches: Iterator[pd.DataFrame], tree: Tree, queries: Queries, home: np.ndarray, at_home: bool) -> Iterator[pd.DataFrame]:
    best, least = np.empty((0, 4), np.int64), queries.least.copy()
    points, nearest, farthest = queries.rings(tree)
    for pdf in batches:
        for block in pdf.itertuples():
            which = np.flatnonzero(home == block.leaf) if at_home else tree.can_hold(block.leaf, points, nearest, farthest)
            rows = block.vectors.reshape(len(block.ids), -1).astype(float).T
            for first in range(0, len(which), SLICE):
                part = which[first:first + SLICE]
                score = queries.vectors[part] @ rows
                allowed = (queries.labels[part][:, None] == block.labels) == queries.same
                allowed &= (score >= least[part][:, None]) & (score <= queries.most[part][:, None]) & (queries.rows[part][:, None] != block.rows)
                score[~allowed] = -np.inf
                if score.shape[1] > queries.k:
                    allowed &= score >= np.partition(score, -queries.k, axis=1)[:, -queries.k][:, None]
                q, r = np.nonzero(allowed)
                found = np.column_stack((part[q], block.rows[r], block.ids[r], score[q, r].astype(np.int64)))
                best = _first(np.concatenate((best, found)), queries.k)
            full = best[queries.k - 1:][best[queries.k - 1:, 0] == best[:len(best) - queries.k + 1, 0]] if len(best) >= queries.k else best[:0]
            least[full[:, 0]] = np.maximum(least[full[:, 0]], full[:, 3])
            farthest = np.minimum(farthest, np.sqrt(np.maximum((queries.vectors ** 2).sum(axis=1) + tree.length ** 2 - 2 * (least - 1), 0)))
    yield pd.DataFrame(best, columns=["query", "row", "id", "score"])


def nearest_rows(spark: SparkSession, tree: Tree, leaves: DataFrame, queries: Queries) -> np.ndarray:
    """(query, row, id, score) of the k best allowed rows of each query, best first.

    The leaf an anchor would stand in is searched first. Its finds narrow the rings for the search of all leaves.
    """
    home, _ = tree.leaves(tree.lifted(queries.vectors))
    found = np.empty((0, 4), np.int64)
    for at_home in (True, False):
        shared = spark.sparkContext.broadcast((tree, queries, home, at_home))
        where = leaves.where(F.col("leaf").isin([int(i) for i in np.unique(home)])) if at_home else leaves
        best = where.mapInPandas(lambda batches, shared=shared: _search_leaves(batches, *shared.value), _FOUND)
        # Every task has its own k best of a query; they are merged before anything is collected.
        best = top_k_per_group(best, "query", [F.col("score").desc(), F.col("id"), F.col("row")], queries.k)
        found = _first(best.select("query", "row", "id", "score").toPandas().to_numpy(np.int64), queries.k)
        shared.destroy()
        full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(queries.rows)) == queries.k)
        last = found[np.searchsorted(found[:, 0], full, side="right") - 1]
        queries.least[full] = np.maximum(queries.least[full], last[:, 3])
    return found


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100),
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among rows.

    rows has vec_id, label and embedding; is_anchor is a condition on vec_id. A negative's score lies between
    the positive's score times the given share (a fraction) and the positive's score; the best come first, ties by
    smaller vec_id. Rows with a null in any of the three columns, or a null or non-finite component, take no part.
    Rows that repeat a vec_id are rows of their own. Shorter vectors count as ending in zeros. Other columns are
    ignored. Scores must stay below 2 ** 53.

    Anchors are searched in blocks of ANCHOR_BLOCK, which bounds what a task and the driver hold.
    """
    spark, path = rows.sparkSession, output_dir(rows.sparkSession, "hard_negatives")
    tree, leaves = build_tree(usable(rows, scale), path)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if tree is None:
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(f"{path}/rows").withColumnRenamed("id", "vec_id").where(is_anchor)
    count = -(-stored.count() // ANCHOR_BLOCK)
    for block in range(count):
        anchors = stored.where(F.pmod(F.xxhash64("row"), F.lit(count)) == block).toPandas()
        found = _mine(spark, tree, leaves, anchors, positives, negatives, share)
        spark.createDataFrame(found, schema).write.parquet(f"{path}/found/{block}")
    return spark.read.schema(schema).parquet(*[f"{path}/found/{block}" for block in range(count)]) if count else spark.createDataFrame([], schema)


def _mine(spark: SparkSession, tree: Tree, leaves: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int,
          share: tuple[int, int]) -> pd.DataFrame:
    vectors = _matrix(anchors["vector"], tree.levels[0].shape[2] - 1)
    row, label, vec_id = (anchors[c].to_numpy(np.int64) for c in ("row", "label", "vec_id"))
    limit = int(tree.length ** 2) + 1
    near = nearest_rows(spark, tree, leaves, Queries(vectors, row, label, np.full(len(row), -limit), np.full(len(row), limit), True, positives))
    anchor, score = near[:, 0], near[:, 3]
    least = -(-share[0] * score // share[1])
    far = nearest_rows(spark, tree, leaves, Queries(vectors[anchor], row[anchor], label[anchor], least, score.copy(), False, negatives))
    pair = far[:, 0]
    rank = np.arange(len(far)) - np.searchsorted(pair, pair) + 1
    return pd.DataFrame({"anchor_id": vec_id[anchor[pair]], "positive_id": near[pair, 2], "rank": rank, "negative_id": far[:, 2],
                         "positive_score": score[pair], "negative_score": far[:, 3]})

"""Near-duplicate groups of documents: SuperMinHash signatures, banding, exact verification, grouping.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.75;
a group is what links connect. The steps are:

1. Equal sets collapse into one node, so thousands of exact copies cost no more than one text.
2. Each node gets a SuperMinHash signature of 128 values in 32 bands of 4. A pair at similarity 0.75
   misses every band with a probability of 5 in a million, more similar pairs far less often.
3. Nodes that share a band form a bucket. The members' whole shingle sets are compared exactly, in blocks
   of bounded size, and each block returns a spanning forest of its links instead of all pairs.
4. Large buckets are dealt over many blocks that share a few members, which ties tight groups together in
   one linear pass. Only members still outside their bucket's main group are then compared with all of it,
   so every pair of the bucket is either connected or tested, and no bucket is capped.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.llm.components import components
from dqengine.llm.prefilter import likely_in, text_key, without
from dqengine.llm.shingles import mix, shingle_sets, text_parts
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

SIGNATURE = 128
BAND_ROWS = 4
BANDS = SIGNATURE // BAND_ROWS
BLOCK = 256
SHARED = 16
PERCENT = 75


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of sets of 64-bit hashes: one row of SIGNATURE 16-bit values for each set.

    Every element visits all positions in an order of its own and brings the value (turn, random number)
    to each; a position keeps its smallest value. Since turns count first, a set is done after the first
    turn that leaves no position open. The order is start + turn * odd step modulo the signature length,
    which is a permutation. Empty sets get zeros.
    """
    out = np.zeros((len(sets), SIGNATURE), np.uint16)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = mix(element ^ np.uint64(0x5851F42D4C957F2D))
    best = np.full(len(sets) * SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(SIGNATURE):
        if not len(element):
            break
        step = (order >> np.uint64(32)) | np.uint64(1)
        place = (order + np.uint64(turn) * step) & np.uint64(SIGNATURE - 1)
        drawn = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(8)
        np.minimum.at(best, owner * SIGNATURE + place.astype(np.int64), drawn | (np.uint64(turn) << np.uint64(56)))
        is_open = (best.reshape(-1, SIGNATURE) >> np.uint64(56) > turn).any(axis=1)[owner]
        element, order, owner = element[is_open], order[is_open], owner[is_open]
    filled = np.array([len(s) > 0 for s in sets], bool)
    out[filled] = best.reshape(-1, SIGNATURE)[filled].astype(np.uint16)
    return out


def _digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        sets = shingle_sets(part["text"].to_pylist())
        yield pa.RecordBatch.from_pydict({
            "doc_id": part["doc_id"], "key": part["key"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            "signature": pa.array([row.tobytes() for row in signatures(sets)], pa.binary())})


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        sets = shingle_sets(part["text"].to_pylist())
        yield pa.RecordBatch.from_pydict({"node": pa.array([_digest(s) for s in sets], pa.binary()), "doc_id": part["doc_id"],
                                          "members": pa.array([_packed(s) for s in sets], pa.binary())})


def _packed(members: np.ndarray) -> bytes:
    """The upper five bytes of each hash, which still tell the shingles of two texts apart."""
    return members.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 5, 8), np.uint8)
    whole[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def overlaps(rows: list[np.ndarray], columns: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every set in `rows` with every set in `columns`."""
    sets = rows + columns
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.flatnonzero(np.bincount(at) > 1)
    rank = np.full(len(values), -1)
    rank[common] = np.arange(len(common))
    at = rank[at]
    found = np.zeros((len(rows), len(columns)), np.float32)
    by_rank = np.argsort(at, kind="stable")
    at, owner = at[by_rank], owner[by_rank]
    for start in range(0, len(common), width):
        a, b = np.searchsorted(at, (start, start + width))
        grid = np.zeros((len(sets), min(width, len(common) - start)), np.float32)
        grid[owner[a:b], at[a:b] - start] = 1
        found += grid[:len(rows)] @ grid[len(rows):].T
    return found


def _forest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what is similar in one block: rows of side 0 against rows of side 1."""
    sets = [_unpacked(m) for m in pdf["members"]]
    side, nodes = pdf["side"].to_numpy(), pdf["node"].tolist()
    rows, columns = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
    if not len(rows) or not len(columns):
        return pd.DataFrame({"a": [], "b": []})
    size = np.array([len(s) for s in sets], np.float32)
    both = overlaps([sets[i] for i in rows], [sets[i] for i in columns])
    near = 100 * both >= PERCENT * (size[rows][:, None] + size[columns][None, :] - both)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, j in zip(*np.nonzero(near), strict=True):
        i, j = int(rows[i]), int(columns[j])
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def _compare(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within the blocks of (bucket, i, j, side, node, doc_id); side -1 stands on both sides."""
    return members.join(sets, ["node", "doc_id"]).groupBy("bucket", "i", "j").applyInPandas(_forest, "a binary, b binary")


def _salt(count: str, size: int = BLOCK) -> Column:
    return F.expr(f"cast(ceil({count} / {size}) as int)")


def _row_key() -> Column:
    """Stands for a row by its doc_id and text; null without doc_id."""
    return text_key(F.concat(F.col("doc_id").cast("string"), F.lit(" "), F.coalesce("text", F.lit(""))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id of the group, and kept marks the documents that carry it. Null and
    blank texts have no shingles and stay alone. Rows without doc_id stay alone too: component_id is null
    and they are kept. Rows that repeat a doc_id each get a result by their own text.
    """
    return _grouped(docs.select("doc_id", "text", F.lit(None).cast("string").alias("key"))).drop("key")


def _grouped(docs: DataFrame) -> DataFrame:
    """near_duplicates for docs (doc_id, text, key), with the key."""
    path = output_dir(docs.sparkSession, "near_duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = write_and_read(docs.mapInArrow(_signed, f"doc_id {id_type}, key string, n_shingles long, node binary, signature binary"), f"{path}/signed")
    nodes = write_and_read(signed.where("node is not null and doc_id is not null").groupBy("node")
                           .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.count("*").alias("copies")),
                           f"{path}/nodes")
    width = 2 * BAND_ROWS
    banded = nodes.select("node", "doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.substring("signature", b * width + 1, F.lit(width)).alias("part")))).alias("key"))
    banded = banded.select("node", "doc_id", F.xxhash64("key.band", "key.part").alias("bucket"))
    # Bands often repeat the same bucket; one of each membership is enough.
    shared_by = write_and_read(banded.select("bucket").groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), f"{path}/shared")
    banded = likely_in(banded, "bucket", shared_by)
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                           F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("size > 1")
    buckets = write_and_read(buckets.groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "size"),
                             f"{path}/buckets")
    members = write_and_read(banded.join(buckets, "bucket"), f"{path}/members")
    # A few documents too many get their sets here; they drop out when sets meet the members they belong to.
    sets = _once(write_and_read(likely_in(docs, "doc_id", members.select("doc_id")).mapInArrow(
        _members, f"node binary, doc_id {id_type}, members binary"), f"{path}/sets"), f"{path}/sets_once")

    shared = (F.col("size") > BLOCK) & (F.pmod(F.xxhash64("bucket", "node"), F.col("size")) < SHARED)
    own = F.pmod(F.xxhash64("node", "bucket"), _salt("size")).cast("int")
    first = members.withColumn("i", F.explode(F.when(shared, F.sequence(F.lit(0), _salt("size") - 1)).otherwise(F.array(own))))
    links = write_and_read(_compare(first.select("bucket", "i", F.lit(0).alias("j"), F.lit(-1).alias("side"), "node", "doc_id"), sets), f"{path}/links")
    groups = _with_rest(members.where(F.col("size") > BLOCK), links, sets, path)

    ids = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = write_and_read(ids.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")), f"{path}/smallest")
    named = write_and_read(ids.join(smallest, "component").select("node", "component_id", "n").join(nodes.select("node", "copies"), "node")
                           .where("n > 1 or copies > 1").select("node", "component_id"), f"{path}/named")
    grouped = signed.select("doc_id", "key", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return grouped.select("doc_id", "key", "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _once(sets: DataFrame, path: str) -> DataFrame:
    """One shingle set for each text, however many rows repeat the text and its doc_id."""
    repeated = sets.groupBy("node", "doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return sets
    return write_and_read(sets.groupBy("node", "doc_id").agg(F.first("members").alias("members")), path)


def _with_rest(large: DataFrame, links: DataFrame, sets: DataFrame, path: str) -> DataFrame:
    """Groups after the members of large buckets outside the bucket's main group were compared with all of it."""
    groups = components(links, f"{path}/first")
    if large.isEmpty():
        return groups
    placed = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = write_and_read(placed, f"{path}/placed")
    main = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
            .where("rest > 0"))
    placed = placed.join(write_and_read(main, f"{path}/main"), "bucket")
    row, column = _salt("rest"), _salt("size")
    turn = F.abs(F.hash("node", "bucket"))
    rest = placed.where("component <> main").select(
        "bucket", (turn % row).alias("i"), F.explode(F.sequence(F.lit(0), column - 1)).alias("j"), F.lit(0).alias("side"), "node", "doc_id")
    every = placed.select("bucket", F.explode(F.sequence(F.lit(0), row - 1)).alias("i"), (turn % column).alias("j"),
                          F.lit(1).alias("side"), "node", "doc_id")
    more = write_and_read(_compare(rest.union(every), sets), f"{path}/more")
    return components(links.union(more), f"{path}/second")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs without near copies: of each group the smallest doc_id stays.

    Rows that repeat both doc_id and text become one; different texts with the same doc_id are judged one by
    one. Rows without doc_id stay as they are. Columns are unchanged.
    """
    path = output_dir(docs.sparkSession, "dropped")
    judged = write_and_read(_grouped(docs.select("doc_id", "text", _row_key().alias("key"))).select("key", "kept"), f"{path}/judged")
    stay = without(docs, _row_key(), judged.where("not kept").select("key"), f"{path}/spared")
    repeated = write_and_read(judged.where("kept and key is not null").groupBy("key").count().where("count > 1").select("key"), f"{path}/repeated")
    if repeated.isEmpty():
        return stay
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _row_key().alias("key"))
    once = likely_in(rows, "key", repeated).join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return without(stay, _row_key(), repeated, f"{path}/others").unionByName(once)

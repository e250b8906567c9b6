"""Matching the rows of two states of a table that share no key, by their content.

Equal rows are paired first. What is left differs somewhere, so a row and its changed version are found by the
parts that stayed: rows meet under combinations of their column values, and two rows that are the only ones of
their table under such a combination are likely partners. Of several likely partners the most similar one is
taken. Combinations of many columns are tried first, smaller ones only for rows that are still alone.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqengine.operators.columns import q
from dqengine.session import output_dir
from dqengine.sources.tables import write_and_read

# Columns are dealt into at most this many parts, and combinations of so many parts are tried, one after the other.
PARTS = 7
KEPT_PARTS = (5, 3, 2)

# Rows of one content are numbered in this many portions, so that no task numbers all copies of a very common row.
PORTIONS = 64


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows (is_after, label, cells) with a number from 1 among the equal rows of their table."""
    rows = rows.withColumn("portion", F.pmod(F.xxhash64("label"), F.lit(PORTIONS)))
    group = ["is_after", "cells"]
    sizes = rows.groupBy(*group, "portion").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.sum("n").over(before)).where("start > 0").drop("n")
    place = F.row_number().over(Window.partitionBy(*group, "portion").orderBy("label"))
    return (rows.withColumn("place", place).join(starts, [*group, "portion"], "left")
            .select(*group, "label", (F.col("place") + F.coalesce("start", F.lit(0))).alias("number")))


def _likely_pairs(rows: DataFrame, width: int, kept: int, most_changed: int) -> DataFrame:
    """(label_before, label_after, cells of both) of rows that choose each other as the most similar partner."""
    parts = [range(width)[i::PARTS] for i in range(min(PARTS, width))]
    chosen = [sorted(i for part in some for i in part) for some in combinations(parts, min(kept, len(parts)))]
    # Equal rows are told apart by their number, so that several copies with the same change find partners too.
    keys = F.array(*[F.struct(F.lit(n).alias("choice"), F.xxhash64("number", *[F.get("cells", F.lit(i)) for i in some]).alias("hash"))
                     for n, some in enumerate(chosen)])
    meetings = rows.select("is_after", "label", F.inline(keys)).groupBy("choice", "hash").agg(
        F.count_if("is_after").alias("n_after"), F.count(F.lit(1)).alias("n"),
        F.max(F.when(~F.col("is_after"), F.col("label"))).alias("label_before"), F.max(F.when(F.col("is_after"), F.col("label"))).alias("label_after"))
    pairs = meetings.where("n = 2 AND n_after = 1").select("label_before", "label_after").distinct()
    for side, is_after in (("before", False), ("after", True)):
        cells = rows.where(F.col("is_after") == is_after).select(F.col("label").alias(f"label_{side}"), F.col("cells").alias(f"cells_{side}"))
        pairs = pairs.join(cells, f"label_{side}")
    differing = F.size(F.filter(F.zip_with("cells_before", "cells_after", lambda b, a: b != a), lambda d: d))
    pairs = pairs.withColumn("differing", differing).where(F.col("differing") <= most_changed)
    for side, other in (("before", "after"), ("after", "before")):
        choice = Window.partitionBy(f"label_{side}").orderBy("differing", F.xxhash64("label_before", "label_after"), f"label_{other}")
        pairs = pairs.withColumn(f"choice_{side}", F.row_number().over(choice))
    return pairs.where("choice_before = 1 AND choice_after = 1").drop("choice_before", "choice_after", "differing")


def match_rows(before: DataFrame, after: DataFrame, label: str, columns: list[str], most_changed: int | None = None) -> DataFrame:
    """Pair the rows of two tables one to one by `columns`: label_before, label_after, changed.

    Every row stands once in the result; one without a partner has null on the other side and in `changed`,
    which otherwise names the columns that differ, ascending. Null equals null. Of a content found n times before
    and m times after, min(n, m) pairs are made. Other partners differ in at most `most_changed` columns, half of
    all unless given. The label, unique and not null in each table, only names the rows. The tables are read twice
    if some content stands in one of them more than once.
    """
    path = output_dir(before.sparkSession, "matching")
    most_changed = len(columns) // 2 if most_changed is None else most_changed
    cells = F.array(*[F.xxhash64(q(c)) for c in columns]).alias("cells")
    rows = before.select(F.lit(False).alias("is_after"), q(label).alias("label"), cells).unionByName(
        after.select(F.lit(True).alias("is_after"), q(label).alias("label"), cells))
    # Most contents stand at most once in each table. Only the rows of the others have to be told apart by a number.
    labels = [F.max(F.when(~F.col("is_after"), F.col("label"))).alias("label_before"), F.max(F.when(F.col("is_after"), F.col("label"))).alias("label_after")]
    contents = rows.groupBy("cells").agg(F.greatest(F.count_if("is_after"), F.count_if(~F.col("is_after"))).alias("copies"), *labels)
    is_done = F.col("label_before").isNotNull() & F.col("label_after").isNotNull() & (F.col("copies") == 1)
    contents = write_and_read(contents.withColumn("cells", F.when(~is_done, F.col("cells"))), f"{path}/contents")
    met = contents.where("copies = 1").drop("copies")
    repeated = write_and_read(contents.where("copies > 1").select("cells"), f"{path}/repeated")
    if not repeated.isEmpty():
        copies = write_and_read(rows.join(repeated, "cells", "left_semi").select(*rows.columns), f"{path}/copies")
        met = met.unionByName(write_and_read(_numbered(copies).groupBy("cells", "number").agg(*labels).drop("number"), f"{path}/equal"))
    paired = met.where("label_before IS NOT NULL AND label_after IS NOT NULL").select(
        "label_before", "label_after", F.array().cast("array<string>").alias("changed"))
    alone = write_and_read(met.where("label_before IS NULL OR label_after IS NULL").select(
        F.col("label_after").isNotNull().alias("is_after"), F.coalesce("label_before", "label_after").alias("label"), "cells"), f"{path}/alone")

    names = sorted(range(len(columns)), key=lambda i: columns[i])
    changed = F.array_compact(F.array(*[F.when(F.get("cells_before", F.lit(i)) != F.get("cells_after", F.lit(i)), F.lit(columns[i])) for i in names]))
    turn = 0
    for kept in KEPT_PARTS:
        while not alone.isEmpty():
            turn += 1
            numbered = write_and_read(_numbered(alone), f"{path}/numbered{turn}")
            pairs = write_and_read(_likely_pairs(numbered, len(columns), kept, most_changed).select("label_before", "label_after", changed.alias("changed")),
                                   f"{path}/pairs{turn}")
            if pairs.isEmpty():
                break
            paired = paired.unionByName(pairs)
            found = pairs.select(F.inline(F.array(F.struct(F.lit(False).alias("is_after"), F.col("label_before").alias("label")),
                                                  F.struct(F.lit(True).alias("is_after"), F.col("label_after").alias("label")))))
            alone = write_and_read(alone.join(found, ["is_after", "label"], "left_anti"), f"{path}/alone{turn}")
    return paired.unionByName(alone.select(
        F.when(~F.col("is_after"), F.col("label")).alias("label_before"), F.when(F.col("is_after"), F.col("label")).alias("label_after"),
        F.lit(None).cast("array<string>").alias("changed")))

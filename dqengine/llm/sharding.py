"""A reproducible shuffle of a corpus into shards of equal size.

Every row has a number: its place in a given order. A Feistel network permutes these numbers, and a permuted
number says which shard the row goes to and which slot it has there. Nothing is drawn or stored, so the place
of any row follows from its number, the number of rows and a seed.

The network works on a grid with at least as many cells as there are rows. A number that lands on one of the
few cells beyond the last row goes through the network again until it lands on a row (cycle walking). The
longest such walk is measured beforehand on those few cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

ROUNDS = 6


def _grid(rows: int) -> tuple[int, int]:
    """Width and height of the smallest nearly square grid with a cell for every row."""
    width = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return width, -(-max(rows, 1) // width)


def _permuted(number: Column, rows: int, seed: int) -> Column:
    """Another cell of the grid for each cell number: x and y are shifted in turn by a hash of the other."""
    width, height = _grid(rows)

    def shifted(part: Column, by: Column, turn: Column, size: int) -> Column:
        return (part + F.pmod(F.xxhash64(F.lit(seed), turn, by), F.lit(size))) % size

    def shift(cell: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(F.when(even, shifted(cell["x"], cell["y"], turn, width)).otherwise(cell["x"]).alias("x"),
                        F.when(even, cell["y"]).otherwise(shifted(cell["y"], cell["x"], turn, height)).alias("y"))

    x = number % width
    start = F.struct(x.cast("long").alias("x"), ((number - x) / width).cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, shift, lambda cell: cell["y"] * width + cell["x"])


def longest_walk(spark: SparkSession, rows: int, seed: int = 0) -> int:
    """How often a row's number goes through the network at most until it lands on a row."""
    width, height = _grid(rows)
    cells = spark.range(rows, width * height).select(F.col("id").alias("cell"))
    steps, before, left = 1, None, width * height - rows
    while left and left != before:  # cells that never leave are not reached from any row
        steps, before = steps + 1, left
        cells = cells.select(_permuted(F.col("cell"), rows, seed).alias("cell")).where(F.col("cell") >= rows)
        left = cells.count()
    return steps


def place(number: Column, rows: int, shards: int, steps: int, seed: int = 0) -> Column:
    """(shard, slot) of the row with this number, counted from 0; steps comes from longest_walk."""
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), number.cast("long"),
                         lambda at, step: F.when((step == 1) | (at >= rows), _permuted(at, rows, seed)).otherwise(at))
    cell = F.transform(F.array(walked), lambda at: F.struct((at % shards).cast("int").alias("shard"), ((at - at % shards) / shards).cast("long").alias("slot")))
    return cell[0]


def numbered(docs: DataFrame, by: list[str]) -> tuple[DataFrame, int]:
    """(row, number) with each row of docs as a struct and its place in the order of `by` from 0; and the number of rows.

    Sorted ranges of rows are stored, and the sizes of the ranges give the first number of each. Rows that are
    equal in `by` are told apart by their place in the input, so even very many of them spread over tasks.
    """
    keys = [F.col(f"row.`{c}`") for c in by] + [F.col("at")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("at"))
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "row", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at"))
    ranged = write_and_read(ranged, f"{output_dir(docs.sparkSession, 'numbered')}/ranges")
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")  # one row per range, not per document
    starts = sizes.select(F.col("range"), (before - F.col("first")).alias("start"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    return ranged.join(F.broadcast(starts), "range").select("row", (F.col("at") + F.col("start")).alias("number")), total


def shuffle_into_shards(docs: DataFrame, by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """docs with the columns shard and slot, both from 0: sizes of shards differ by one row at most.

    `by` names the columns whose order numbers the rows; equal rows in equal order give equal places in every
    run. Nulls count as values and come first. Columns of docs called shard or slot are replaced.
    """
    rows, total = numbered(docs, by)
    placed = rows.select("row", place(F.col("number"), total, shards, longest_walk(docs.sparkSession, total, seed), seed).alias("place"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "place.shard", "place.slot")


def write_shards(docs: DataFrame, path: str, by: list[str], shards: int, seed: int = 0) -> None:
    """Write docs as Parquet to the new folder `path`, one folder per shard, with the rows in the order of their slots."""
    placed = shuffle_into_shards(docs, by, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

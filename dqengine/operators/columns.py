"""Column helpers shared by the operators: type classes, long (column, value) form, one-row reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType)

from dqengine.session import output_dir
from dqengine.sources.tables import write_and_read

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def q(name: str) -> Column:
    """Column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NUMERIC_TYPES)


def dtype_name(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def as_text(df: DataFrame, name: str, seconds: bool = False) -> Column:
    """A column rendered as text without loss: numbers in plain decimal form, timestamps with their fraction
    (or as yyyy-MM-dd HH:mm:ss in the session time zone when seconds=True)."""
    dt = df.schema[name].dataType.simpleString()
    if dt == "timestamp" and seconds:
        return F.date_format(q(name), "yyyy-MM-dd HH:mm:ss")
    if dt == "string":
        return q(name)
    if dt.startswith(("array", "map", "struct")):
        return F.to_json(q(name))
    if dt in ("double", "float"):
        # -0.0 and 0.0 are the same number; render both as 0.0.
        text = F.when(q(name) == 0, F.lit(0.0)).otherwise(q(name)).cast("string")
        plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        return F.when(text.contains("E") & (F.abs(q(name)) < 1e19) & (F.abs(q(name)) > 1e-6), plain).otherwise(text)
    return q(name).cast("string")


def long_values(df: DataFrame, cols: list[str] | None = None, *, text: bool = True) -> DataFrame:
    """Unpivot to (column_name, value) rows, one per non-null cell; values as text when text=True."""
    cols = cols if cols is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def one_row_to_long(row_df: DataFrame, per_column: dict[str, dict[str, Column]], names: list[str],
                    schema: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate into one row per column.

    per_column[c][field] are expressions over row_df; schema gives the output field types in order.
    """
    structs = []
    for c in names:
        fields = [F.lit(c).alias("column_name")]
        for f, t in schema.items():
            e = per_column[c].get(f)
            fields.append((e if e is not None else F.lit(None)).cast(t).alias(f))
        structs.append(F.struct(*fields))
    return row_df.select(F.inline(F.array(*structs)))


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int, rank_name: str = "_rank") -> DataFrame:
    """Keep the first k rows per group in the given order.

    row_number() with a rank filter lets Spark apply a partial per-partition limit before the shuffle, so
    only k rows per group and partition travel, however large a group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Attach 1-based positions in a total order without moving all rows to one task.

    Rows are range-partitioned and sorted by the order keys; per-partition row counts (one number per
    partition) give each partition's offset, and a row's position is its offset plus its index inside the
    partition. The sorted rows are stored between the counting pass and the numbering pass.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = write_and_read(ranged, f"{output_dir(spark, 'positions')}/sorted")
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    starts = F.broadcast(spark.createDataFrame(offsets, "_pid int, _start bigint"))  # one row per partition
    index_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranged.join(starts, "_pid").select(*[q(c) for c in df.columns], (F.col("_start") + index_in_part + 1).cast("bigint").alias(name))

"""Change history of keyed rows: which values held from when to when.

All versions of a key are compared in order of time within one shuffle by key. The history keeps the times of
the versions that each of its rows stands for, so a late version can be put in its place afterwards without
the original rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqengine.operators.columns import q


def change_history(df: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """One row per run of equal versions of a key: version_no, valid_from, valid_to, changed and the columns.

    Rows equal in key and time are copies, of which one counts. A version equal to the one just before it in all
    `columns` (null equals null) opens no row. `changed` names the columns that differ from the key's previous
    row, ascending. `delivered_at` lists the times of the versions behind the row.
    """
    in_time = Window.partitionBy("_key").orderBy("_time")
    values = F.struct(*[q(c) for c in columns])
    rows = df.select(q(key).alias("_key"), q(time).alias("_time"), values.alias("_now"))
    rows = rows.withColumn("_copy", F.lag("_time").over(in_time).eqNullSafe(F.col("_time")) & (F.row_number().over(in_time) > 1)).where("NOT _copy")
    rows = rows.select("*", F.lag("_now").over(in_time).alias("_before"), (F.row_number().over(in_time) == 1).alias("_first"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("_now").getField(c).eqNullSafe(F.col("_before").getField(c)), F.lit(c)) for c in sorted(columns)]))
    rows = rows.withColumn("changed", F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(differing))
    rows = rows.withColumn("_opens", F.col("_first") | (F.size("changed") > 0))
    rows = rows.withColumn("version_no", F.sum(F.col("_opens").cast("int")).over(in_time).cast("int"))
    rows = rows.withColumn("delivered_at", F.collect_list("_time").over(
        Window.partitionBy("_key", "version_no").orderBy("_time").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return rows.where("_opens").select(
        F.col("_key").alias(key), "version_no", F.col("_time").alias("valid_from"), F.lead("_time").over(in_time).alias("valid_to"),
        F.size("delivered_at").cast("bigint").alias("deliveries"), "changed", *[F.col("_now").getField(c).alias(c) for c in columns], "delivered_at")


def add_versions(history: DataFrame, df: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """The history with further rows, late ones included; only keys that the rows hold are worked out anew.

    Versions that the history has already change nothing, so a delivery may be added twice.
    """
    keys = df.select(q(key)).distinct()
    known = history.join(keys, key, "left_semi").select(q(key), F.explode("delivered_at").alias(time), *[q(c) for c in columns])
    redone = change_history(known.unionByName(df.select(*[q(c) for c in known.columns])), key, time, columns)
    return history.join(keys, key, "left_anti").select(*redone.columns).unionByName(redone)

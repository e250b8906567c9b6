"""Before/after comparisons of a table and its cleaned version.

Per-column statistics of both versions come from fused aggregations and are joined on column name
(tables of one row per column). Cell differences join the two versions on a key and count, per column,
keys whose values differ; examples are a bounded per-column top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.operators.columns import as_text, is_numeric, long_values, one_row_to_long, q, top_k_per_group


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: nulls, distinct non-null values, and for numeric columns negatives, min, max."""
    names = df.columns
    aggs = [F.lit(1).alias("_one")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(q(c).isNull()).alias(f"_z{i}"))
        if is_numeric(df, c):
            aggs += [F.count_if(q(c) < 0).alias(f"_ng{i}"), F.min(q(c)).cast("double").alias(f"_lo{i}"),
                     F.max(q(c)).cast("double").alias(f"_hi{i}")]
    row = df.agg(*aggs)
    per = {}
    for i, c in enumerate(names):
        e = {"nulls": F.col(f"_z{i}")}
        if is_numeric(df, c):
            e.update({"negatives": F.col(f"_ng{i}"), "min": F.col(f"_lo{i}"), "max": F.col(f"_hi{i}")})
        per[c] = e
    stats = one_row_to_long(row, per, names, {"nulls": "bigint", "negatives": "bigint", "min": "double", "max": "double"})
    distinct = long_values(df).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    return stats.join(distinct, "column_name", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("bigint"))


def table_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    nb, na = len(before.columns), len(after.columns)
    return b.crossJoin(a).select("rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("rows_change"),
                                 F.lit(nb).cast("int").alias("cols_before"), F.lit(na).cast("int").alias("cols_after"),
                                 F.lit(na - nb).cast("int").alias("cols_change"))


def column_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per column of before: dropped flag and nulls/distinct/negatives/min/max before and after."""
    sb = column_stats(before)
    sa = column_stats(after)
    b = sb.select("column_name", *[F.col(c).alias(f"{c}_before") for c in ("nulls", "distinct", "negatives", "min", "max")])
    a = sa.select("column_name", F.lit(True).alias("_present"),
                  *[F.col(c).alias(f"{c}_after") for c in ("nulls", "distinct", "negatives", "min", "max")])
    j = b.join(a, "column_name", "left")
    return j.select("column_name", F.col("_present").isNull().alias("dropped"),
                    "nulls_before", "nulls_after", "distinct_before", "distinct_after", "negatives_before",
                    "negatives_after", "min_before", "min_after", "max_before", "max_after")


def cell_diff(before: DataFrame, after: DataFrame, key: str, cols: list[str], examples: int = 5) -> DataFrame:
    """Per compared column: keys whose text values differ (NULL equals NULL) and up to `examples` such keys."""
    b = before.select(q(key).alias("_key"), *[as_text(before, c).alias(f"_b{i}") for i, c in enumerate(cols)])
    a = after.select(q(key).alias("_key"), *[as_text(after, c).alias(f"_a{i}") for i, c in enumerate(cols)])
    return changed_cells(b.join(a, "_key"), F.col("_key"), {c: (F.col(f"_b{i}"), F.col(f"_a{i}")) for i, c in enumerate(cols)}, examples)


def changed_cells(rows: DataFrame, key: Column, versions: dict[str, tuple[Column, Column]], examples: int = 5) -> DataFrame:
    """cell_diff for rows that hold both versions: name -> (text before, text after)."""
    diffs = rows.select(key.alias("_key"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (~b.eqNullSafe(a)).alias("changed")) for c, (b, a) in versions.items()]))).where("changed")
    counts = diffs.groupBy("column_name").agg(F.count(F.lit(1)).alias("changed"))
    ex = (top_k_per_group(diffs, "column_name", [F.col("_key")], examples)
          .groupBy("column_name").agg(F.collect_list("_key").alias("examples")))
    base = rows.sparkSession.createDataFrame([(c,) for c in versions], "column_name string")
    return (base.join(counts, "column_name", "left").join(ex, "column_name", "left")
            .select("column_name", F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))


def null_status_expr(before: F.Column, after: F.Column) -> F.Column:
    return (F.when((after == 0) & (before > 0), "Fully resolved")
            .when((before > 0) & (after > 0), "Partially filled")
            .when((after > 0) & (before == 0), "Introduced (merge)")
            .otherwise("No nulls"))

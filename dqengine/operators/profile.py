"""Profiles and type inference.

All per-column counters of a table are fused into one wide aggregation (one scan, map-side partial
aggregation, a single tiny row shuffled). Distinct counts and samples come from the long
(column_name, value) form: one shuffle of distinct pairs, then a per-column top-k that Spark limits per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqengine.functions.dates import has_date_digits, has_month_word, parse_datetime_lenient
from dqengine.functions.numbers import is_plain_integer, is_plain_number, parse_number_lenient
from dqengine.operators.quantiles import exact_percentiles
from dqengine.operators.columns import (as_text, dtype_name, long_values, numeric_columns,
                                        one_row_to_long, q, string_columns, top_k_per_group)


def _pct(part, total, digits):
    return F.when(total > 0, F.bround(part * 100.0 / total, digits)).otherwise(F.lit(0.0))


# Values are counted by this many leading bits of their hash when samples are chosen.
HASH_RANGE_BITS = 10


def distinct_and_samples(df: DataFrame, k: int, cols: list[str] | None = None) -> DataFrame:
    """Per column: exact number of distinct non-null values and up to k of them as text.

    The samples are the values with the smallest hashes. Values are counted by ranges of their hash, and only the lowest
    ranges that hold k values are sorted.
    """
    pairs = long_values(df, cols).distinct()
    hash_range = F.shiftright(F.xxhash64("value"), 64 - HASH_RANGE_BITS)
    ranges = pairs.groupBy("column_name", hash_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    below = F.sum("_n").over(Window.partitionBy("column_name").orderBy("_range")) - F.col("_n")
    counts = ranges.withColumn("_below", below).groupBy("column_name").agg(
        F.sum("_n").alias("distinct_count"), F.max(F.when(F.col("_below") < k, F.col("_range"))).alias("_last"))
    low = pairs.join(F.broadcast(counts.select("column_name", "_last")), "column_name").where(hash_range <= F.col("_last"))
    samples = (top_k_per_group(low, "column_name", [F.xxhash64("value"), F.col("value")], k)
               .groupBy("column_name").agg(F.collect_list("value").alias("samples")))
    return counts.drop("_last").join(samples, "column_name", "full")


# Column types that get numeric range, mean and negative counts in a profile.
STAT_TYPES = ("bigint", "double")


def profile(df: DataFrame, level: str = "basic") -> DataFrame:
    """Per-column profile: dtype, nulls, null %, distinct count, samples; numeric range, mean, negatives.

    level 'basic': 8 samples, mean to 4 decimals, negative counts. level 'light': 5 samples, mean to
    2 decimals, no negative count column.
    """
    basic = level == "basic"
    k, mean_digits = (8, 4) if basic else (5, 2)
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    stat_cols = {c for c in names if dtype_name(df, c) in STAT_TYPES}
    for i, c in enumerate(names):
        aggs.append(F.count_if(q(c).isNull()).alias(f"_z{i}"))
        if c in stat_cols:
            aggs += [F.min(q(c)).cast("double").alias(f"_lo{i}"), F.max(q(c)).cast("double").alias(f"_hi{i}"),
                     F.avg(q(c)).alias(f"_av{i}"), F.count_if(q(c) < 0).alias(f"_ng{i}")]
    row = df.agg(*aggs)
    per = {}
    for i, c in enumerate(names):
        e = {"dtype": F.lit(dtype_name(df, c)), "null_count": F.col(f"_z{i}"),
             "null_pct": _pct(F.col(f"_z{i}"), F.col("_n"), 1)}
        if c in stat_cols:
            e.update({"min": F.col(f"_lo{i}"), "max": F.col(f"_hi{i}"),
                      "mean": F.bround(F.col(f"_av{i}"), mean_digits), "negative_count": F.col(f"_ng{i}")})
        per[c] = e
    schema = {"dtype": "string", "null_count": "bigint", "null_pct": "double", "min": "double", "max": "double",
              "mean": "double"}
    if basic:
        schema["negative_count"] = "bigint"
    stats = one_row_to_long(row, per, names, schema)
    ds = distinct_and_samples(df, k)
    out = stats.join(ds, "column_name", "left")
    cols = ["column_name", "dtype", "null_count", "null_pct",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"), "min", "max", "mean"]
    if basic:
        cols.append("negative_count")
    cols.append(F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))
    return out.select(*cols)


def profile_rich(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                 accuracy: int = 10000) -> DataFrame:
    """Spread and percentile statistics of numeric columns, all doubles rounded half-even to 4 decimals.

    Percentiles are exact with linear interpolation at position (n-1)p, found from a range-partitioned
    frequency table (bounded memory per task); approx=True uses a fixed-size quantile sketch instead
    (rank error 1/accuracy, one pass) and returns unrounded values.
    """
    cols = cols if cols is not None else numeric_columns(df)
    probs = [0.5, 0.05, 0.25, 0.75, 0.95]
    exact = {} if approx else exact_percentiles(df, cols, probs)
    aggs = []
    for i, c in enumerate(cols):
        v = q(c).cast("double")
        pct = (F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), accuracy) if approx
               else F.array(*[F.lit(x).cast("double") for x in exact[c][1]]))
        aggs += [F.count(v).alias(f"_nn{i}"), F.count_if(v.isNull()).alias(f"_z{i}"), F.avg(v).alias(f"_av{i}"),
                 F.stddev_samp(v).alias(f"_sd{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"),
                 pct.alias(f"_p{i}"), F.count_if(v < 0).alias(f"_ng{i}"), F.count_if(v == 0).alias(f"_zc{i}")]
    row = df.agg(*aggs)
    rnd = (lambda e: e) if approx else (lambda e: F.bround(e, 4))
    per = {}
    for i, c in enumerate(cols):
        p = F.col(f"_p{i}")
        per[c] = {"non_null": F.col(f"_nn{i}"), "null_count": F.col(f"_z{i}"), "mean": rnd(F.col(f"_av{i}")),
                  "std": rnd(F.col(f"_sd{i}")), "min": rnd(F.col(f"_lo{i}")), "max": rnd(F.col(f"_hi{i}")),
                  "median": rnd(p[0]), "p5": rnd(p[1]), "p25": rnd(p[2]), "p75": rnd(p[3]), "p95": rnd(p[4]),
                  "negative_count": F.col(f"_ng{i}"), "zero_count": F.col(f"_zc{i}")}
    schema = {"non_null": "bigint", "null_count": "bigint", "mean": "double", "std": "double", "min": "double",
              "max": "double", "median": "double", "p5": "double", "p25": "double", "p75": "double", "p95": "double",
              "negative_count": "bigint", "zero_count": "bigint"}
    return one_row_to_long(row, per, cols, schema)


def null_summary(df: DataFrame) -> DataFrame:
    """Columns with nulls: null_count, null % (2 decimals) and the table's total null cells."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(q(c).isNull()).alias(f"_z{i}") for i, c in enumerate(names)])
    per = {c: {"null_count": F.col(f"_z{i}"), "null_pct": _pct(F.col(f"_z{i}"), F.col("_n"), 2),
               "total_nulls": sum((F.col(f"_z{j}") for j in range(len(names))), F.lit(0))}
           for i, c in enumerate(names)}
    out = one_row_to_long(row, per, names, {"null_count": "bigint", "null_pct": "double", "total_nulls": "bigint"})
    return out.where(F.col("null_count") > 0)


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells of every column (zero included): column_name, nulls."""
    names = df.columns
    row = df.agg(*[F.count_if(q(c).isNull()).alias(f"_z{i}") for i, c in enumerate(names)])
    return one_row_to_long(row, {c: {"nulls": F.col(f"_z{i}")} for i, c in enumerate(names)}, names,
                           {"nulls": "bigint"})


def distinct_counts_approx(df: DataFrame, lg_k: int = 12, threshold: int = 50) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column, one scan.

    Uses the DataSketches HLL aggregate: one compact binary sketch per column (2^lg_k registers, about
    1.6 % standard error at lg_k=12), merged map-side, so memory and shuffle stay fixed whatever the size.
    """
    names = df.columns

    def key(c):
        dt = dtype_name(df, c)
        return q(c) if dt in ("string", "int", "bigint") else as_text(df, c)

    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(key(c), lg_k)).alias(f"_d{i}") for i, c in enumerate(names)])
    out = one_row_to_long(row, {c: {"estimate": F.col(f"_d{i}")} for i, c in enumerate(names)}, names,
                          {"estimate": "double"})
    return out.withColumn("low_cardinality", F.col("estimate") <= threshold)


# What a text reads as, from the narrowest storage type to the widest.
INTEGER, NUMBER, OTHER_TEXT = 0, 1, 2


def _number_kind(v: Column) -> Column:
    return F.when(v.isNull(), F.lit(None)).when(~is_plain_number(v), OTHER_TEXT).when(is_plain_integer(v), INTEGER).otherwise(NUMBER)


def infer_storage_types(df: DataFrame) -> DataFrame:
    """Storage type per column: string columns whose values are all integers -> bigint, all plain numbers ->
    double, else string; non_numeric counts non-null values that are not plain numbers."""
    names = df.columns
    aggs = []
    for i, c in enumerate(names):
        if dtype_name(df, c) == "string":
            aggs += [F.max(f"_kind{i}").alias(f"_widest{i}"), F.count_if(F.col(f"_kind{i}") == OTHER_TEXT).alias(f"_nonnum{i}")]
    kinds = df.select(*[_number_kind(q(c)).alias(f"_kind{i}") for i, c in enumerate(names) if dtype_name(df, c) == "string"])
    row = kinds.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    per = {}
    for i, c in enumerate(names):
        if dtype_name(df, c) == "string":
            widest = F.col(f"_widest{i}")
            dt = F.when(widest == INTEGER, "bigint").when(widest == NUMBER, "double").otherwise("string")
            per[c] = {"datatype": dt, "non_numeric": F.col(f"_nonnum{i}")}
        else:
            per[c] = {"datatype": F.lit(dtype_name(df, c)), "non_numeric": F.lit(0)}
    return one_row_to_long(row, per, names, {"datatype": "string", "non_numeric": "bigint"})


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value, n): every distinct non-null value of every column as text, with its count.

    Value tests then run once per distinct value and are weighted by n, so repeated values cost nothing
    and the test expression appears once in the plan whatever the number of columns.
    """
    return long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def semantic_types(df: DataFrame, date_min: float = 75.0, number_min: float = 85.0, max_categories: int = 30,
                   max_category_len: int = 60) -> DataFrame:
    """Chart type per column from its text values: date, numeric, categorical or text (whole table)."""
    found = chart_types(value_counts(df), ["column_name"], date_min, number_min, max_categories, max_category_len)
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("semantic_type", F.lit("text")).alias("semantic_type"), F.coalesce("date_pct", F.lit(0.0)).alias("date_pct"),
        F.coalesce("number_pct", F.lit(0.0)).alias("number_pct"), F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def chart_types(counts: DataFrame, keys: list[str], date_min: float = 75.0, number_min: float = 85.0, max_categories: int = 30,
                max_category_len: int = 60) -> DataFrame:
    """Chart type per column from its distinct text values with their counts (keys, value, n)."""
    is_date = parse_datetime_lenient(F.col("value")).isNotNull()
    is_num = parse_number_lenient(F.col("value")).isNotNull()
    stats = counts.groupBy(*keys).agg(
        (_weighted(is_date) * 100.0 / F.sum("n")).alias("date_pct"), (_weighted(is_num) * 100.0 / F.sum("n")).alias("number_pct"),
        F.max(F.length("value")).alias("max_len"), F.count(F.lit(1)).alias("distinct_count"))
    kind = (F.when(F.col("date_pct") >= date_min, "date").when(F.col("number_pct") >= number_min, "numeric")
            .when((F.col("distinct_count") <= max_categories) & (F.col("max_len") <= max_category_len), "categorical")
            .otherwise("text"))
    return stats.select(*keys, kind.alias("semantic_type"), "date_pct", "number_pct", "distinct_count")


DATE_NAME_WORDS = ("date", "timestamp", "birthday")


def name_says_date(column_name: str) -> bool:
    n = column_name.lower()
    return any(n == kw or n.startswith(kw + "_") or n.endswith("_" + kw) or f"_{kw}_" in n for kw in DATE_NAME_WORDS)


def _weighted(cond):
    return F.sum(F.when(cond, F.col("n")).otherwise(0))


def date_column_detect(df: DataFrame) -> DataFrame:
    """Which text columns hold dates, from the name and the share of date-like values (whole columns)."""
    strings = string_columns(df)
    v = F.col("value")
    tests = long_values(df, strings).select("column_name", has_date_digits(v).alias("digits"), has_month_word(v).alias("month"),
                                            is_plain_number(v).alias("number"))
    stats = tests.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("digits") | F.col("month")).alias("_any"),
                                             F.count_if("number").alias("_num"), F.count_if("digits").alias("_dg"),
                                             F.count_if("month").alias("_mo")).collect()
    by = {r["column_name"]: r for r in stats}
    rows = []
    for c in df.columns:
        if c not in strings:
            rows.append((c, False))
            continue
        r = by.get(c)
        n = r["_n"] if r else 0
        if name_says_date(c):
            rows.append((c, bool(r and r["_any"] > 0)))
        elif n == 0 or r["_num"] * 2 > n:
            rows.append((c, False))
        else:
            rows.append((c, bool(r["_dg"] > n * 0.4 or r["_mo"] > n * 0.4)))
    return df.sparkSession.createDataFrame(rows, "column_name string, is_date boolean")


def date_layout_mix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per date column and layout family: values (repeats count) and how many of them parse as dates.

    Classification and parsing run once per distinct value; counts are weighted by repeats.
    """
    from dqengine.functions.dates import date_layout, parse_date
    vc = value_counts(df, cols)
    tagged = vc.select("column_name", "n", date_layout(F.col("value")).alias("layout"),
                       parse_date(F.col("value")).isNotNull().alias("ok"))
    return tagged.groupBy("column_name", "layout").agg(F.sum("n").alias("values"),
                                                       F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("parsed"))

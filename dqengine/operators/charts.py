"""Chart data: bar, line, pie, histogram and scatter series as tidy DataFrames.

Each chart is a single aggregation (map-side partial aggregation, small shuffle) and, for top-k charts,
an ordered limit over the already-aggregated groups. Histogram bounds come from one min/max aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqengine.operators.columns import q, with_positions
from dqengine.operators.profile import null_counts


def missing_bar(df: DataFrame) -> DataFrame:
    """Columns with NULLs, ranked by missing cells descending then name: pos, column_name, missing."""
    counts = null_counts(df).where(F.col("nulls") > 0)
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("pos"), "column_name",
                         F.col("nulls").alias("missing"))


def line_series(df: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Non-null values of a column in row order: pos (1-based), value as double."""
    rows = df.where(q(value).isNotNull()).select(*[q(c) for c in order], q(value).cast("double").alias("value"))
    return with_positions(rows, [q(c) for c in order]).select("pos", "value")


def _rank_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """Positions over an already small (top-k) frame."""
    return df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_counts(df: DataFrame, label: Column, k: int) -> DataFrame:
    """Counts per label, the k largest by count desc then label asc: pos, label, count.

    The top-k is an ordered limit over the aggregated groups: each partition keeps its k best and only
    those are merged, however many distinct labels there are.
    """
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("label").asc()]
    top = counts.orderBy(*order).limit(k)
    return _rank_small(top, order).select("pos", "label", "count")


def top_with_other(df: DataFrame, column: str, k: int = 6) -> DataFrame:
    """Top k labels (trimmed, NULL as 'nan') and one 'Other' row summing the rest when above zero."""
    label = F.coalesce(F.trim(q(column)), F.lit("nan"))
    top = ranked_counts(df, label, k)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    shown = top.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_shown"))
    other = (total.crossJoin(shown).select((F.col("_all") - F.col("_shown")).alias("count"))
             .where(F.col("count") > 0).select(F.lit(k + 1).cast("int").alias("pos"), F.lit("Other").alias("label"),
                                               F.col("count").cast("bigint")))
    return top.unionByName(other)


def top_categories(df: DataFrame, column: str, k: int = 12) -> DataFrame:
    """k most frequent trimmed values, NULL or empty as 'unknown'."""
    t = F.trim(q(column))
    label = F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)
    return ranked_counts(df, label, k)


def table_summary(df: DataFrame) -> DataFrame:
    """rows, cols, total NULL cells and rows belonging to groups of equal rows (strings trimmed)."""
    names = df.columns
    trimmed = [F.trim(q(c)).alias(c) if df.schema[c].dataType.simpleString() == "string" else q(c) for c in names]
    groups = df.select(*trimmed).groupBy(*[q(c) for c in names]).agg(F.count(F.lit(1)).alias("_n"))
    dup = groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("dup_rows"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    sum((F.count_if(q(c).isNull()) for c in names), F.lit(0)).alias("total_nulls"))
    return totals.crossJoin(dup).select("rows", F.lit(len(names)).cast("int").alias("cols"),
                                        F.col("total_nulls").cast("bigint"), F.col("dup_rows").cast("bigint"))


def histogram(df: DataFrame, column: str, bins: int = 10, degenerate: str = "single", min_values: int = 2) -> DataFrame:
    """Equal-width bins between min and max (last bin closed); empty bins included.

    degenerate='single': a zero-width range gives one bin holding every value; 'unit': width 1/bins.
    Tables with fewer than min_values values give no rows.
    """
    v = q(column).cast("double")
    vals = df.where(v.isNotNull()).select(v.alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    flat = F.col("hi") == F.col("lo")
    if degenerate == "unit":
        width = F.when(flat, F.lit(1.0 / bins)).otherwise((F.col("hi") - F.col("lo")) / bins)
        nb = F.lit(bins)
    else:
        width = (F.col("hi") - F.col("lo")) / bins
        nb = F.when(flat, F.lit(1)).otherwise(F.lit(bins))
    frame = stats.where(F.col("n") >= min_values).select("lo", "hi", "n", width.alias("w"), nb.alias("nb"))
    idx = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.col("nb")))
    counts = vals.crossJoin(F.broadcast(frame)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = frame.select("lo", "w", "hi", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    upper = F.when(F.col("w") == 0, F.col("hi")).otherwise(lower + F.col("w"))
    return (all_bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def daily_average(df: DataFrame, time_col: str, value: str, min_days: int = 2) -> DataFrame:
    """Per UTC day of time_col: rows with a non-null value and their mean; no rows if fewer than min_days days."""
    rows = df.where(q(value).isNotNull())
    daily = rows.groupBy(utc_day(q(time_col)).alias("day")).agg(F.count(F.lit(1)).alias("rows"),
                                                                   F.avg(q(value).cast("double")).alias("avg"))
    ndays = daily.agg(F.count(F.lit(1)).alias("_days"))
    return daily.crossJoin(ndays).where(F.col("_days") >= min_days).drop("_days")


def chart_agg(df: DataFrame, x: str, y: str, k: int = 10) -> DataFrame:
    """Group by trimmed x (NULL/empty as '(empty)'): count, sum of numeric y, avg = sum / count; top k by count."""
    t = F.trim(q(x).cast("string"))
    label = F.when(t.isNull() | (t == ""), F.lit("(empty)")).otherwise(t)
    yv = q(y).cast("double")
    g = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"), F.sum(yv).alias("_sum"))
    order = [F.col("count").desc(), F.col("label").asc()]
    top = _rank_small(g.orderBy(*order).limit(k), order)
    return top.select("pos", "label", "count", F.coalesce("_sum", F.lit(0.0)).alias("sum")).withColumn(
        "avg", F.col("sum") / F.col("count"))


def share_labels(chart: DataFrame) -> DataFrame:
    """Each row's share of the shown total: share = 100*count/total and a label rounded half up
    (0 decimals from 10 %, else 1 decimal, printed with fixed-point formatting)."""
    total = F.sum("count").over(Window.partitionBy())
    share = F.col("count") * 100.0 / total
    with_share = chart.select("pos", "label", share.alias("share"))
    text = F.when(F.col("share") >= 10, F.concat(F.format_number(F.round(F.col("share"), 0), 0), F.lit("%"))) \
        .otherwise(F.concat(F.format_string("%.1f", F.round(F.col("share"), 1)), F.lit("%")))
    return with_share.select("pos", "label", "share", F.regexp_replace(text, ",", "").alias("share_text"))


def scatter(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pairs (x, y) as doubles where both are present, repeats kept."""
    return df.where(q(x).isNotNull() & q(y).isNotNull()).select(q(x).cast("double").alias("x"),
                                                                 q(y).cast("double").alias("y"))


def scatter_sample(df: DataFrame, x: str, y: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of scatter pairs, each kept with probability fraction; same seed, same sample."""
    return scatter(df, x, y).sample(withReplacement=False, fraction=fraction, seed=seed)


def with_day_positions(daily: DataFrame) -> DataFrame:
    """Positions 1..n of a daily series in day order (one row per day, so the series is small)."""
    return daily.withColumn("pos", F.row_number().over(Window.orderBy("day")).cast("int"))

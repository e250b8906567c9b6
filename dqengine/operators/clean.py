"""Cleaning operators: structural clean, text normalisation, category correction, dates, prices, negatives.

Statistics that decide a plan (null counts, distinct counts, parse rates) are gathered in one fused
aggregation; the rewrite itself is a single projection. The only driver-side data are per-column numbers
and, for category correction, a dictionary of at most max_distinct values that is broadcast back.
"""

from __future__ import annotations

import difflib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.functions.dates import parse_date
from dqengine.functions.numbers import parse_money
from dqengine.functions.text import text_kind, title_case
from dqengine.operators.columns import is_numeric, q, string_columns
from dqengine.session import output_dir
from dqengine.sources.tables import write_and_read


def _non_null_count(cols: list[str]) -> F.Column:
    return sum((q(c).isNotNull().cast("int") for c in cols), F.lit(0))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose cells are all NULL."""
    return df.na.drop(how="all")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per distinct row (all columns, NULL equal to NULL)."""
    return df.dropDuplicates()


def row_threshold(ncols: int, share: float) -> int:
    return max(1, int(ncols * share))


def drop_sparse_rows(df: DataFrame, share: float = 0.5) -> DataFrame:
    """Keep rows with at least max(1, floor(ncols * share)) non-null cells."""
    return df.where(_non_null_count(df.columns) >= row_threshold(len(df.columns), share))


def column_fill(df: DataFrame, share: float = 0.3) -> DataFrame:
    """Per column: non-null cells and whether they reach max(1, floor(rows * share))."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(names)]).first()
    need = max(1, int(row["_n"] * share))
    data = [(c, int(row[f"_c{i}"]), int(row[f"_c{i}"]) >= need) for i, c in enumerate(names)]
    return df.sparkSession.createDataFrame(data, "column_name string, non_null bigint, kept boolean")


@dataclass
class BasicCleanReport:
    rows_in: int = 0
    rows_after_empty: int = 0
    rows_after_dedup: int = 0
    rows_out: int = 0
    cols_in: int = 0
    cols_after_empty: int = 0
    cols_out: int = 0
    dropped_columns: list = field(default_factory=list)


def clean_basic(df: DataFrame, row_share: float = 0.5, col_share: float = 0.3) -> tuple[DataFrame, BasicCleanReport]:
    """Drop empty rows, empty columns, duplicate rows, sparse rows, then sparse columns.

    Identical rows are grouped once with their multiplicity (map-side pre-aggregation, one shuffle) and
    stored. Every step's counts follow from one small aggregation of those distinct rows by their
    number of filled cells (at most columns + 1 result rows): all-null rows are the bucket with no filled
    cell, an all-null column has no filled cell in any bucket, and because dropped columns are entirely
    NULL a row's filled cells over the kept columns equal its filled cells over all columns.
    """
    names = df.columns
    grouped = (df.groupBy(*[q(c) for c in names]).agg(F.count(F.lit(1)).alias("_mult"))
               .withColumn("_nn", _non_null_count(names)))
    grouped = write_and_read(grouped, f"{output_dir(df.sparkSession, 'clean_basic')}/distinct")
    buckets = grouped.groupBy("_nn").agg(F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                                         *[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(names)]).collect()
    rep = BasicCleanReport(rows_in=int(sum(b["_rows"] for b in buckets)), cols_in=len(names))
    rep.rows_after_empty = rep.rows_in - int(sum(b["_rows"] for b in buckets if b["_nn"] == 0))
    kept = [c for i, c in enumerate(names) if sum(b[f"_c{i}"] for b in buckets) > 0]
    rep.cols_after_empty = len(kept)
    rep.rows_after_dedup = int(sum(b["_distinct"] for b in buckets if b["_nn"] > 0))
    need_row = row_threshold(len(kept), row_share)
    full = [b for b in buckets if b["_nn"] >= need_row]
    rep.rows_out = int(sum(b["_distinct"] for b in full))
    need_col = max(1, int(rep.rows_out * col_share))
    final_cols = [c for i, c in enumerate(names) if c in kept and sum(b[f"_c{i}"] for b in full) >= need_col]
    rep.cols_out = len(final_cols)
    rep.dropped_columns = sorted(c for c in names if c not in final_cols)
    cleaned = grouped.where(F.col("_nn") >= need_row).select(*[q(c) for c in final_cols])
    return cleaned, rep


def clean_text(df: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Normalise string columns by the kind their name suggests: email lower-cased, geo and name title-cased."""
    kinds = kinds or {}
    out = []
    for f in df.schema.fields:
        c = f.name
        kind = kinds.get(c, text_kind(c)) if c in string_columns(df) else "other"
        if kind == "email":
            out.append(F.lower(q(c)).alias(c))
        elif kind in ("geo", "name"):
            out.append(title_case(q(c)).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def ratio(a: str, b: str) -> float:
    """Ratcliff-Obershelp similarity 2M/T of a to b (longest common block first, earliest in a then b)."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def cluster_keys(counts: list[tuple[str, int]], threshold: float = 0.65) -> dict[str, str]:
    """Cluster lower-cased keys visited by count desc, key asc; returns key -> cluster spelling (most frequent key)."""
    ordered = sorted(counts, key=lambda kv: (-kv[1], kv[0]))
    clusters: list[list[tuple[str, int]]] = []
    for key, n in ordered:
        best, best_score = None, -1.0
        for idx, members in enumerate(clusters):
            score = ratio(key, members[0][0])
            if score > best_score:
                best, best_score = idx, score
        if best is not None and best_score >= threshold:
            clusters[best].append((key, n))
        else:
            clusters.append([(key, n)])
    mapping = {}
    for members in clusters:
        spelling = sorted(members, key=lambda kv: (-kv[1], kv[0]))[0][0]
        for key, _ in members:
            mapping[key] = spelling
    return mapping


def fuzzy_dictionary(df: DataFrame, column: str, threshold: float = 0.65, max_distinct: int = 50) -> DataFrame | None:
    """raw -> canonical for every distinct non-null value of a low-cardinality text column, else None.

    Counting is distributed; only when the column has 2..max_distinct distinct raw values are those
    keys (at most max_distinct) clustered on the driver, so the driver never holds more than that.
    """
    spark = df.sparkSession
    raw = df.where(q(column).isNotNull()).groupBy(q(column).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    probe = raw.limit(max_distinct + 1).collect()
    if not (2 <= len(probe) <= max_distinct):
        return None
    key_counts: dict[str, int] = {}
    for r in probe:
        k = r["raw"].strip().lower()
        key_counts[k] = key_counts.get(k, 0) + r["n"]
    mapping = cluster_keys(list(key_counts.items()), threshold)
    table = spark.createDataFrame([(r["raw"], mapping[r["raw"].strip().lower()]) for r in probe],
                                  "raw string, spelling string")
    return table.select("raw", title_case("spelling").alias("canonical"))


def fuzzy_categories(df: DataFrame, column: str, threshold: float = 0.65, max_distinct: int = 50) -> DataFrame:
    """One row per distinct non-null value: raw and its canonical spelling (raw itself when not clustered)."""
    mapping = fuzzy_dictionary(df, column, threshold, max_distinct)
    if mapping is None:
        return df.where(q(column).isNotNull()).select(q(column).alias("raw")).distinct().select(
            "raw", F.col("raw").alias("canonical"))
    return mapping


def date_columns(df: DataFrame, decisions: dict[str, bool | None], detected: dict[str, bool]) -> list[str]:
    """String columns to parse as dates: decided true, or undecided and detected."""
    out = []
    for c in string_columns(df):
        d = decisions.get(c)
        if d is True or (d is None and detected.get(c, False)):
            out.append(c)
    return out


def convert_columns(df: DataFrame, cols: list[str], parser, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the given text columns in one projection; returns (converted table, per-column parse counts).

    With a path the converted table is stored there and counted from there, so every value is parsed once.
    """
    conv = df.select(*[parser(q(c)).alias(c) if c in cols else q(c) for c in df.columns])
    if path:
        conv = write_and_read(conv, path)
    if not cols:
        stats = df.sparkSession.createDataFrame([], "column_name string, non_null bigint, parsed bigint")
        return conv, stats
    row = df.agg(*[F.count(q(c)).alias(f"_n{i}") for i, c in enumerate(cols)]).crossJoin(
        conv.agg(*[F.count(q(c)).alias(f"_p{i}") for i, c in enumerate(cols)]))
    stats = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"), F.col(f"_p{i}").alias("parsed"))
        for i, c in enumerate(cols)])))
    return conv, stats


def clean_dates(df: DataFrame, cols: list[str], path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Convert date columns with parse_date; stats: non_null, parsed, parse_rate (% to 1 decimal)."""
    conv, stats = convert_columns(df, cols, parse_date, path)
    rate = F.when(F.col("non_null") > 0, F.bround(F.col("parsed") * 100.0 / F.col("non_null"), 1)).otherwise(0.0)
    return conv, stats.withColumn("parse_rate", rate)


# Name keywords of columns holding money.
PRICE_WORDS = ("price", "cost", "amount", "value", "salary", "revenue", "total", "usd", "eur", "gbp", "fee", "charge",
               "wage", "income", "earnings")


def convert_dates_and_prices(df: DataFrame, date_cols: list[str], price_cols: list[str]) -> tuple[DataFrame, list, list]:
    """Parse date and money columns in one projection and count parses in one pass.

    The converted rows are stored together with a presence flag per converted column, so the parse
    runs once per row: the statistics aggregation and every later step read the stored rows.
    """
    conv = df.select(*[parse_date(q(c)).alias(c) if c in date_cols else parse_money(q(c)).alias(c) if c in price_cols
                       else q(c) for c in df.columns],
                     *[q(c).isNotNull().alias(f"_had{i}") for i, c in enumerate(date_cols + price_cols)])
    conv = write_and_read(conv, f"{output_dir(df.sparkSession, 'converted')}/rows")
    both = date_cols + price_cols
    dates, prices = [], []
    if both:
        row = conv.agg(*[F.count_if(F.col(f"_had{i}")).alias(f"_n{i}") for i in range(len(both))],
                       *[F.count(q(c)).alias(f"_p{i}") for i, c in enumerate(both)]).first()
        for i, c in enumerate(both):
            n, p = int(row[f"_n{i}"]), int(row[f"_p{i}"])
            if c in date_cols:
                dates.append({"column_name": c, "non_null": n, "parsed": p, "parse_rate": round(100.0 * p / n, 1) if n else 0.0})
            else:
                prices.append({"column_name": c, "non_null": n, "parsed": p, "failed": n - p})
    return conv.drop(*[f"_had{i}" for i in range(len(both))]), dates, prices


def price_columns(df: DataFrame) -> list[str]:
    return [c for c in string_columns(df) if any(w in c.lower() for w in PRICE_WORDS)]


def clean_prices(df: DataFrame, cols: list[str] | None = None, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Convert money text columns with parse_money; stats: non_null, parsed, failed."""
    cols = price_columns(df) if cols is None else cols
    conv, stats = convert_columns(df, cols, parse_money, path)
    return conv, stats.withColumn("failed", F.col("non_null") - F.col("parsed"))


# Name keywords: sign errors in money become absolute values; negative counts and measures become NULL.
ABS_WORDS = ("salary", "wage", "income", "revenue", "price", "cost", "amount", "fee", "charge", "total", "balance")
NULL_WORDS = ("age", "years", "old", "tenure", "distance", "height", "weight", "count", "quantity", "qty", "score",
              "rate", "percent", "pct")


@dataclass(frozen=True)
class ColumnDecision:
    is_date: bool | None = None
    can_be_negative: bool | None = None
    negative_action: str | None = None


def negative_plan(df: DataFrame, cols: list[str], decisions: dict[str, ColumnDecision]) -> dict[str, str]:
    """Column -> 'abs' or 'null' for numeric columns whose negatives are repaired."""
    plan = {}
    for c in cols:
        if not is_numeric(df, c):
            continue
        n = c.lower()
        abs_name = any(w in n for w in ABS_WORDS)
        null_name = any(w in n for w in NULL_WORDS)
        dec = decisions.get(c, ColumnDecision())
        if dec.can_be_negative is False or abs_name or null_name:
            plan[c] = "abs" if (dec.negative_action == "abs" or (abs_name and not null_name)) else "null"
    return plan


def fix_negatives(df: DataFrame, plan: dict[str, str]) -> DataFrame:
    """Apply the negative plan in one projection: abs or NULL for values below zero."""
    out = []
    for c in df.columns:
        action = plan.get(c)
        if action == "abs":
            out.append(F.when(q(c) < 0, -q(c)).otherwise(q(c)).alias(c))
        elif action == "null":
            out.append(F.when(q(c) < 0, F.lit(None)).otherwise(q(c)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def decisions_from_table(table: DataFrame) -> dict[str, ColumnDecision]:
    """Read a small decisions table (column_name, is_date, can_be_negative, negative_action) to the driver."""
    return {r["column_name"]: ColumnDecision(r["is_date"], r["can_be_negative"], r["negative_action"])
            for r in table.select("column_name", "is_date", "can_be_negative", "negative_action").collect()}


ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def valid_mappings(mappings: DataFrame, column: str, kind: str) -> DataFrame:
    """Distinct raw value (trimmed) -> smallest valid mapped value for one column.

    kind 'date': mapped value must be yyyy-MM-dd and a real date; 'number': a plain decimal; 'text': non-empty.
    The result has one row per distinct raw value, so it is as large as the value dictionary, not the data.
    """
    m = mappings.where(F.col("column_name") == column).select(
        F.trim(F.col("raw_value")).alias("raw"), F.col("mapped_value").alias("mapped"))
    if kind == "date":
        ok = F.col("mapped").rlike(ISO_DATE_RE) & F.to_date(F.try_to_timestamp(F.col("mapped"), F.lit("yyyy-MM-dd"))).isNotNull()
    elif kind == "number":
        ok = F.col("mapped").rlike(DECIMAL_RE)
    else:
        ok = F.col("mapped").isNotNull() & (F.length(F.col("mapped")) > 0)
    return m.where(ok).groupBy("raw").agg(F.min("mapped").alias("mapped"))


def apply_mapping(df: DataFrame, column: str, mapping: DataFrame, fallback, out_name: str, cast: str | None = None,
                  convert=None) -> DataFrame:
    """Overlay a raw->mapped dictionary on one column: mapped value when present, else fallback(column).

    The dictionary is joined on the trimmed raw value; Spark broadcasts it when its size is under the
    broadcast threshold and shuffles otherwise, so a large dictionary still works.
    """
    alias = f"_map_{column}"
    right = mapping.select(F.col("raw").alias(f"{alias}_raw"), F.col("mapped").alias(alias))
    joined = df.join(right, F.trim(q(column)) == F.col(f"{alias}_raw"), "left")
    mapped = F.col(alias)
    if convert is not None:
        mapped = convert(mapped)
    elif cast:
        mapped = mapped.try_cast(cast)
    value = F.when(q(column).isNull(), F.lit(None)).otherwise(F.coalesce(mapped, fallback(q(column))))
    return joined.withColumn(out_name, value).drop(f"{alias}_raw", alias)

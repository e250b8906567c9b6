"""Cleaning jobs: structural clean, text and category normalisation, parsers, dates, prices, negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqengine.functions import dates as DT
from dqengine.functions import numbers as NUM
from dqengine.functions.nulls import normalize_nulls
from dqengine.functions.text import MONTH_WORDS_FR_ES, MONTH_WORDS_OTHER, english_months, title_case
from dqengine.operators import clean as K
from dqengine.operators import compare as CMP
from dqengine.operators import profile as P
from dqengine.operators.columns import q, string_columns, top_k_per_group
from dqengine.plans.common import (CUSTOMER_COLUMNS, CUSTOMERS, ORDER_COLUMNS, ORDER_TEXT, ORDERS, PRODUCTS, load_table,
                                   loaded_sql, one_row, output_dir, read_table, write_and_read)

_LOADED_ORDERS = loaded_sql("shop_orders", ORDER_COLUMNS, ORDER_TEXT)
_LOADED_CUSTOMERS = loaded_sql("shop_customers", CUSTOMER_COLUMNS, CUSTOMER_COLUMNS)

# Reference SQL (DuckDB, tables as views under their names).
DISTINCT_LOADED_ORDERS_SQL = f"SELECT DISTINCT * FROM ({_LOADED_ORDERS})"

HALF_FILLED_CUSTOMERS_SQL = f"""
SELECT * FROM ({_LOADED_CUSTOMERS}) WHERE {" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in CUSTOMER_COLUMNS)} >= 3
"""

ORDER_COLUMN_FILL_SQL = f"""
WITH t AS ({_LOADED_ORDERS}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS n FROM t" for c in ORDER_COLUMNS)})
SELECT column_name, non_null, non_null >= greatest(1, CAST(floor(n * 0.3) AS BIGINT)) AS kept FROM c
"""

NEGATIVES_REPAIRED_SQL = """
SELECT order_id, ingested_at, CASE WHEN quantity < 0 THEN NULL ELSE quantity END AS quantity,
       CASE WHEN unit_price < 0 THEN -unit_price ELSE unit_price END AS unit_price,
       CASE WHEN total_amount < 0 THEN -total_amount ELSE total_amount END AS total_amount
FROM shop_orders
"""


def _distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    parts = [df.select(q(c).alias("raw")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw").isNotNull()).distinct()


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct row of the loaded order table."""
    return K.drop_duplicate_rows(load_table(spark, base_dir, ORDERS))


def drop_sparse_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows with at least half of their cells filled."""
    return K.drop_sparse_rows(load_table(spark, base_dir, CUSTOMERS), 0.5)


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order column: filled cells and whether they reach 30 % of the rows."""
    return K.column_fill(load_table(spark, base_dir, ORDERS), 0.3)


def basic_clean(spark: SparkSession, base_dir: str, table: str):
    before = load_table(spark, base_dir, table)
    after, report = K.clean_basic(before)
    return before, after, report


def clean_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural clean of the order table; writes the cleaned table and returns the step counts."""
    _, after, r = basic_clean(spark, base_dir, ORDERS)
    after.write.parquet(f"{output_dir(spark, 'clean_basic')}/cleaned")
    return one_row(spark, {"rows_in": r.rows_in, "rows_after_empty": r.rows_after_empty,
                           "rows_after_dedup": r.rows_after_dedup, "rows_out": r.rows_out, "cols_in": r.cols_in,
                           "cols_after_empty": r.cols_after_empty, "cols_out": r.cols_out,
                           "dropped_columns": r.dropped_columns},
                   "rows_in bigint, rows_after_empty bigint, rows_after_dedup bigint, rows_out bigint, cols_in int, "
                   "cols_after_empty int, cols_out int, dropped_columns array<string>")


def table_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the order table before and after the basic clean."""
    before, after, _ = basic_clean(spark, base_dir, ORDERS)
    return CMP.table_delta(before, after)


def column_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column statistics of the order table before and after the basic clean."""
    before, after, _ = basic_clean(spark, base_dir, ORDERS)
    return CMP.column_delta(before, after)


def null_change_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts before and after the basic clean for the order, customer and product tables."""
    parts = []
    for t in (ORDERS, CUSTOMERS, PRODUCTS):
        before, after, _ = basic_clean(spark, base_dir, t)
        nb = P.null_counts(before).withColumnRenamed("nulls", "nulls_before")
        na = P.null_counts(after).withColumnRenamed("nulls", "nulls_after")
        parts.append(nb.join(na, "column_name", "left").select(
            F.lit(t).alias("table_name"), "column_name", "nulls_before", "nulls_after",
            (F.col("nulls_after") - F.col("nulls_before")).alias("change")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per remaining column: nulls before and after the basic clean, cells filled and resolution status."""
    before, after, _ = basic_clean(spark, base_dir, ORDERS)
    nb = P.null_counts(before).withColumnRenamed("nulls", "nulls_before")
    na = P.null_counts(after).withColumnRenamed("nulls", "nulls_after")
    j = na.join(nb, "column_name")
    return j.select("column_name", "nulls_before", "nulls_after", (F.col("nulls_before") - F.col("nulls_after")).alias("filled"),
                    CMP.null_status_expr(F.col("nulls_before"), F.col("nulls_after")).alias("status"))


def clean_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer table with e-mails lower-cased and places and names title-cased."""
    return K.clean_text(load_table(spark, base_dir, CUSTOMERS))


def title_case_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct customer name and its title-cased form."""
    names = _distinct_values(load_table(spark, base_dir, ORDERS), ["customer_name"])
    return names.select("raw", title_case("raw").alias("titled"))


def fuzzy_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct category spelling and the canonical spelling of its cluster."""
    return K.fuzzy_categories(load_table(spark, base_dir, ORDERS), "category")


def english_month_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct date texts of orders and customers with foreign month words replaced by English ones."""
    orders = _distinct_values(load_table(spark, base_dir, ORDERS), ["order_date", "delivery_date"])
    customers = _distinct_values(load_table(spark, base_dir, CUSTOMERS), ["join_date"])
    raw = orders.unionByName(customers).distinct()
    words = MONTH_WORDS_FR_ES + MONTH_WORDS_OTHER
    return raw.select("raw", english_months(F.col("raw"), words).alias("english"))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order and delivery date text and the date it parses to."""
    raw = _distinct_values(load_table(spark, base_dir, ORDERS), ["order_date", "delivery_date"])
    return raw.select("raw", DT.parse_date("raw").alias("parsed"))


def parse_dates_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct customer join date text and its date, month-year text included."""
    raw = _distinct_values(load_table(spark, base_dir, CUSTOMERS), ["join_date"])
    return raw.select("raw", DT.parse_date_extended("raw").alias("parsed"))


def parse_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct list price text and the amount it reads as."""
    raw = _distinct_values(load_table(spark, base_dir, ORDERS), ["list_price"])
    return raw.select("raw", NUM.parse_money("raw").alias("amount"))


def parse_number_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct list price text and the number a lenient reader takes from it."""
    raw = _distinct_values(load_table(spark, base_dir, ORDERS), ["list_price"])
    return raw.select("raw", NUM.parse_number_lenient("raw").alias("number"))


def parse_datetime_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order and delivery date text and its timestamp under the lenient layout list."""
    raw = _distinct_values(load_table(spark, base_dir, ORDERS), ["order_date", "delivery_date"])
    return raw.select("raw", DT.parse_datetime_lenient("raw").alias("parsed"))


def order_decisions(spark: SparkSession, base_dir: str) -> dict[str, K.ColumnDecision]:
    return K.decisions_from_table(read_table(spark, base_dir, "column_decisions"))


def date_columns_of(df: DataFrame, decisions: dict[str, K.ColumnDecision]) -> list[str]:
    detected = {r["column_name"]: r["is_date"] for r in P.date_column_detect(df).collect()}
    return K.date_columns(df, {c: d.is_date for c, d in decisions.items()}, detected)


def clean_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every date column of the loaded order table; writes the typed table, returns parse counts."""
    df = load_table(spark, base_dir, ORDERS)
    cols = date_columns_of(df, order_decisions(spark, base_dir))
    return K.clean_dates(df, cols, f"{output_dir(spark, 'clean_dates')}/table")[1]


def clean_price_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every money text column of the loaded order table; writes the typed table, returns counts."""
    df = load_table(spark, base_dir, ORDERS)
    return K.clean_prices(df, path=f"{output_dir(spark, 'clean_prices')}/table")[1]


def fix_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order quantities, prices and totals with impossible negatives repaired."""
    df = read_table(spark, base_dir, ORDERS)
    plan = K.negative_plan(df, ["quantity", "unit_price", "total_amount"], order_decisions(spark, base_dir))
    return K.fix_negatives(df, plan).select("order_id", "ingested_at", "quantity", "unit_price", "total_amount")


def apply_value_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dates, prices, categories and statuses with external value mappings overlaid when valid."""
    df = load_table(spark, base_dir, ORDERS)
    maps = read_table(spark, base_dir, "value_mappings")
    df = K.apply_mapping(df, "order_date", K.valid_mappings(maps, "order_date", "date"), DT.parse_date, "_order_date",
                         convert=_iso_date)
    df = K.apply_mapping(df, "list_price", K.valid_mappings(maps, "list_price", "number"), NUM.parse_money,
                         "list_price_value", cast="double")
    df = K.apply_mapping(df, "category", K.valid_mappings(maps, "category", "text"), lambda c: c, "_category")
    df = K.apply_mapping(df, "status", K.valid_mappings(maps, "status", "text"), lambda c: c, "_status")
    return df.select("order_id", "ingested_at", F.col("_order_date").alias("order_date"), "list_price_value",
                     F.col("_category").alias("category"), F.col("_status").alias("status"))


def _iso_date(c):
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def date_samples_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct date text of the order and customer tables with the date it becomes; writes three samples per column."""
    parts = []
    for t in (ORDERS, CUSTOMERS):
        df = load_table(spark, base_dir, t)
        cols = [c for c in string_columns(df) if "date" in c.lower() or "birthday" in c.lower()]
        parts.append(P.value_counts(df, cols).select(F.lit(t).alias("table_name"), "column_name", F.col("value").alias("before"),
                                                     DT.parse_date("value").alias("after"), F.col("n").alias("cells")))
    out = output_dir(spark, "date_samples")
    pairs = write_and_read(parts[0].unionByName(parts[1]), f"{out}/all")
    named = pairs.withColumn("_column", F.concat_ws(".", "table_name", "column_name"))
    top_k_per_group(named, "_column", [F.col("cells").desc(), F.col("before")], 3).drop("_column", "_rank").write.parquet(f"{out}/samples")
    return pairs


def source_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each delivered order file brought: new orders, updates, repeats, missing cells, unreadable dates and prices."""
    raw = read_table(spark, base_dir, ORDERS)
    text = normalize_nulls(raw.select(F.struct("source_file", "order_id").alias("_given"), *[q(c) for c in raw.columns]))
    missing = sum((q(c).isNull().cast("int") for c in raw.columns), F.lit(0))
    bad_dates = sum(((F.col(c).isNotNull() & DT.parse_date(c).isNull()).cast("int") for c in ("order_date", "delivery_date")), F.lit(0))
    bad_price = (F.col("list_price").isNotNull() & NUM.parse_money("list_price").isNull()).cast("int")
    rows = text.select("_given.source_file", "_given.order_id", "ingested_at", missing.alias("missing"), bad_dates.alias("bad_dates"),
                       bad_price.alias("bad_prices"))
    sums = [F.sum(c).alias(c) for c in ("missing", "bad_dates", "bad_prices")]
    versions = rows.groupBy("source_file", "order_id", "ingested_at").agg(F.count(F.lit(1)).alias("n"), *sums)
    is_new = F.col("ingested_at").eqNullSafe(F.min("ingested_at").over(Window.partitionBy("order_id")))
    return versions.withColumn("is_new", is_new).groupBy("source_file").agg(
        F.sum("n").alias("row_count"), F.count_if("is_new").alias("new_orders"), F.count_if(~F.col("is_new")).alias("updates"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"), *sums)

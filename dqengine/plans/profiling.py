"""Profiling and type-inference jobs over the order and reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.functions.nulls import normalize_nulls
from dqengine.operators import impute as I
from dqengine.operators import profile as P
from dqengine.operators.catalog import column_records
from dqengine.operators.columns import as_text
from dqengine.plans.common import (CUSTOMERS, ORDER_COLUMNS, ORDER_TEXT, ORDERS, PRODUCTS, load_table, loaded_sql,
                                   output_dir, read_table, write_and_read)

NUMERIC = ["quantity", "unit_price", "total_amount"]

_LOADED_ORDERS = loaded_sql("shop_orders", ORDER_COLUMNS, ORDER_TEXT)
_NULLS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS n FROM t"
                            for c in ORDER_COLUMNS)

# Reference SQL (DuckDB, tables as views under their names).
NULLS_AFTER_LOAD_SQL = f"""
WITH t AS ({_LOADED_ORDERS}), c AS ({_NULLS}), s AS (SELECT sum(null_count) AS total FROM c)
SELECT column_name, null_count, round_even(100.0 * null_count / n, 2) AS null_pct, s.total AS total_nulls
FROM c, s WHERE null_count > 0
"""

NUMERIC_SPREAD_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS null_count,
       round_even(avg({c}), 4) AS mean, round_even(stddev_samp({c}), 4) AS std, round_even(min({c}), 4) AS min,
       round_even(max({c}), 4) AS max, round_even(quantile_cont({c}, 0.5), 4) AS median,
       round_even(quantile_cont({c}, 0.05), 4) AS p5, round_even(quantile_cont({c}, 0.25), 4) AS p25,
       round_even(quantile_cont({c}, 0.75), 4) AS p75, round_even(quantile_cont({c}, 0.95), 4) AS p95,
       count_if({c} < 0) AS negative_count, count_if({c} = 0) AS zero_count
FROM shop_orders""" for c in NUMERIC)


def normalize_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table as loaded: text trimmed, leading apostrophes removed, null tokens as NULL."""
    return load_table(spark, base_dir, ORDERS)


def profile_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the loaded order table."""
    return P.profile(load_table(spark, base_dir, ORDERS), "basic")


def profile_light(spark: SparkSession, base_dir: str) -> DataFrame:
    """Light profiles of the customer and product reference tables."""
    parts = [P.profile(load_table(spark, base_dir, t), "light").select(F.lit(t).alias("table_name"), "*")
             for t in (CUSTOMERS, PRODUCTS)]
    return parts[0].unionByName(parts[1])


def profile_rich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread and exact percentiles of the order table's numeric columns."""
    return P.profile_rich(read_table(spark, base_dir, ORDERS), NUMERIC)


def profile_rich_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles from a fixed-size sketch (rank error 1e-4) for very large tables."""
    out = P.profile_rich(read_table(spark, base_dir, ORDERS), NUMERIC, approx=True)
    return out.select("column_name", "non_null", "min", "max", "median", "p5", "p25", "p75", "p95")


def impute_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median fill values and exact NULL counts of the numeric order columns."""
    return I.median_fill_values(read_table(spark, base_dir, ORDERS), NUMERIC, approx=True)


def null_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values after load, with share and table total."""
    return P.null_summary(load_table(spark, base_dir, ORDERS))


def distinct_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per column and the low-cardinality flag."""
    return P.distinct_counts_approx(load_table(spark, base_dir, ORDERS))


def infer_storage_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage type per column of the order and customer tables."""
    parts = [P.infer_storage_types(load_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in (ORDERS, CUSTOMERS)]
    return parts[0].unionByName(parts[1])


def semantic_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart type of every order column, from its values read as text."""
    raw = read_table(spark, base_dir, ORDERS)
    text = normalize_nulls(raw.select(*[as_text(raw, c, seconds=True).alias(c) for c in raw.columns]))
    return P.semantic_types(text)


def date_column_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which text columns of the order and customer tables hold dates."""
    parts = [P.date_column_detect(load_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in (ORDERS, CUSTOMERS)]
    return parts[0].unionByName(parts[1])


def column_catalog_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column catalogue rows of the order table; writes them and the dataset's counts and status."""
    raw = read_table(spark, base_dir, ORDERS)
    loaded = load_table(spark, base_dir, ORDERS)
    records = column_records(raw, P.infer_storage_types(loaded), P.null_counts(loaded))
    out = output_dir(spark, "column_catalog")
    rows = write_and_read(records, f"{out}/columns")
    dataset = loaded.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(ORDERS).alias("name"), F.col("row_count").cast("bigint"), F.lit(len(raw.columns)).alias("column_count"),
        F.lit("processed").alias("status"), F.current_timestamp().alias("updated_at"))
    dataset.write.parquet(f"{out}/dataset")
    return rows


def date_layout_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix of date layouts in the order and delivery dates of the loaded order table, with parse counts."""
    return P.date_layout_mix(load_table(spark, base_dir, ORDERS), ["order_date", "delivery_date"])

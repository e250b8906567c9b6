"""Validation jobs: rule checks, sequential rule application, violation reports and statistical rules."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.functions.dates import parse_date
from dqengine.functions.nulls import normalize_text
from dqengine.operators import rules as R
from dqengine.plans.common import (ORDER_COLUMNS, ORDER_TEXT, ORDERS, load_table, loaded_sql, output_dir, read_table,
                                   write_and_read)

NUMERIC = ["quantity", "unit_price", "total_amount"]
FIXED_COLUMNS = ["order_id", "ingested_at", "quantity", "unit_price", "total_amount"]

_LOADED_ORDERS = loaded_sql("shop_orders", ORDER_COLUMNS, ORDER_TEXT)

# Reference SQL (DuckDB, tables as views under their names).
IQR_FENCES_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS c, CAST({c} AS DOUBLE) AS v FROM shop_orders WHERE {c} IS NOT NULL" for c in NUMERIC)}),
q AS (SELECT c, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY c),
f AS (SELECT c, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM q WHERE n >= 10 AND q3 - q1 <> 0),
k AS (SELECT f.c, f.lo, f.hi, count_if(v.v < f.lo) AS lo_v, count_if(v.v > f.hi) AS hi_v FROM f JOIN v ON v.c = f.c
      GROUP BY f.c, f.lo, f.hi)
SELECT c AS column_name, 'low' AS bound, lo AS fence, lo_v AS violations FROM k WHERE lo_v > 0
UNION ALL
SELECT c, 'high', hi, hi_v FROM k WHERE hi_v > 0
"""

REQUIRED_AND_IDENTIFIER_SQL = f"""
WITH t AS ({_LOADED_ORDERS})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{role}' AS role, count(*) - count({c}) AS missing, "
                    + (f"count(*) - count({c}) = 0" if role == "required" else "true") + " AS passed FROM t"
                    for c, role in [("customer_name", "required"), ("product", "required"), ("quantity", "required"),
                                    ("order_date", "required"), ("order_id", "identifier"), ("customer_id", "identifier")])}
"""


def order_rules(spark: SparkSession, base_dir: str) -> list[R.Rule]:
    return R.rules_from_table(read_table(spark, base_dir, "quality_rules"))


def rule_condition_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplied rule: whether its condition is in the safe grammar and names existing columns."""
    cols = read_table(spark, base_dir, ORDERS).columns
    return R.condition_check(read_table(spark, base_dir, "quality_rules"), cols)


def masked_orders(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[R.Rule]]:
    df = read_table(spark, base_dir, ORDERS)
    rules = R.runnable_rules(order_rules(spark, base_dir), df.columns)
    return R.apply_rules_masked(df, rules), rules


def apply_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows after all accepted rules, with the names of the columns flagged on each row.

    Writes the fixed table with one boolean FLAG_<column> per flagged column.
    """
    masked, _ = masked_orders(spark, base_dir)
    fixed = R.fixed_rows(masked)
    stored = write_and_read(fixed, f"{output_dir(spark, 'apply_rules')}/fixed")
    return stored.select(*FIXED_COLUMNS, "flags")


def violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule with violations: its metadata, rows violating it at its turn and rows fixed."""
    masked, rules = masked_orders(spark, base_dir)
    return R.violation_counts(masked, rules)


def flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows per column after validation and their share of the returned rows."""
    masked, _ = masked_orders(spark, base_dir)
    return R.flag_summary(R.fixed_rows(masked))


def validate_and_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the rules; write kept rows and rows removed by drop rules (with the removing rule) apart."""
    masked, rules = masked_orders(spark, base_dir)
    masked = masked.persist(StorageLevel.MEMORY_AND_DISK)
    out = output_dir(spark, "validate")
    R.fixed_rows(masked).write.parquet(f"{out}/validated")
    quarantine = R.quarantined_rows(masked, rules).drop(*[c for c in masked.columns if c.startswith("_m") or c == R.ALIVE])
    stored = write_and_read(quarantine, f"{out}/quarantine")
    masked.unpersist()
    return stored.select("order_id", "ingested_at", "rule_id")


def iqr_outlier_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier fences at 3 x IQR per numeric order column and their violation counts."""
    return R.iqr_rules(read_table(spark, base_dir, ORDERS), NUMERIC, k=3.0, min_count=10)


def near_constant_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare departures from the dominant value in numeric order columns with zero IQR."""
    return R.near_constant_rules(read_table(spark, base_dir, ORDERS), NUMERIC)


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns must be filled; identifier columns are listed for imputation to skip."""
    return R.required_columns_check(load_table(spark, base_dir, ORDERS),
                                    ["customer_name", "product", "quantity", "order_date"], ["order_id", "customer_id"])


def delivery_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders delivered before they were ordered, with how many days early."""
    df = read_table(spark, base_dir, ORDERS)
    od = parse_date(normalize_text(F.col("order_date")))
    dd = parse_date(normalize_text(F.col("delivery_date")))
    dated = df.select("order_id", "ingested_at", od.alias("order_date"), dd.alias("delivery_date"))
    return dated.where(F.col("delivery_date") < F.col("order_date")).withColumn(
        "days_early", F.datediff("order_date", "delivery_date").cast("int"))

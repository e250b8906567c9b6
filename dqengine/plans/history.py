"""Jobs that follow the order table over time: change history, growing profiles and comparison of two states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.functions.nulls import normalize_nulls
from dqengine.operators import catalog as CAT
from dqengine.operators.compare import changed_cells
from dqengine.operators.growing_profile import profile_deliveries, profile_so_far
from dqengine.operators.history import add_versions, change_history
from dqengine.operators.matching import match_rows
from dqengine.plans.common import ORDER_COLUMNS, ORDER_TEXT, ORDERS, loaded_sql, output_dir, read_table, write_and_read
from dqengine.session import path_exists

# What an order says, as opposed to which order it is and how it arrived.
CONTENT = [c for c in ORDER_COLUMNS if c not in ("order_id", "source_file", "ingested_at")]

_ORDERS = loaded_sql(ORDERS, ORDER_COLUMNS, [c for c in ORDER_TEXT if c not in ("order_id", "source_file")])
_IN_TIME = "OVER (PARTITION BY order_id ORDER BY ingested_at)"
_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) {_IN_TIME} THEN '{c}' END" for c in sorted(CONTENT))

# Reference SQL (DuckDB, tables as views under their names).
ORDER_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (order_id, ingested_at) * FROM ({_ORDERS})),
compared AS (SELECT *, row_number() {_IN_TIME} = 1 AS is_first, list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS differing FROM versions),
numbered AS (SELECT *, sum(CASE WHEN is_first OR len(differing) > 0 THEN 1 ELSE 0 END) {_IN_TIME} AS version_no FROM compared),
counted AS (SELECT *, count(*) OVER (PARTITION BY order_id, version_no) AS deliveries FROM numbered)
SELECT order_id, CAST(version_no AS INTEGER) AS version_no, ingested_at AS valid_from, lead(ingested_at) {_IN_TIME} AS valid_to, deliveries,
       CASE WHEN is_first THEN [] ELSE differing END AS changed, {", ".join(CONTENT)}
FROM counted WHERE is_first OR len(differing) > 0
"""


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_nulls(read_table(spark, base_dir, ORDERS), as_given=("order_id", "source_file"))


def order_history(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Which values every order held from when to when, and which columns each update changed; written as a table.

    Calls that name the same run add the rows to the same history, late versions of an order included.
    """
    target = f"{output_dir(spark, 'order_history', run)}/history"
    orders = _orders(spark, base_dir)
    written = CAT.read_latest(spark, target)
    if written is None:
        history = change_history(orders, "order_id", "ingested_at", CONTENT)
    else:
        history = add_versions(written, orders, "order_id", "ingested_at", CONTENT)
    return CAT.write_next(spark, target, history).drop("delivered_at")


def profile_by_delivery(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Column profile of the order table after each delivered file, merged from one stored profile per file.

    Calls that name the same run read only the rows of files that have no stored profile yet.
    """
    store = f"{output_dir(spark, 'delivery_profiles', run)}/profiles"
    orders = _orders(spark, base_dir)
    if path_exists(spark, store):
        known = spark.read.parquet(store).select(F.col("delivery").alias("source_file")).distinct()
        orders = orders.join(known, "source_file", "left_anti").select(*orders.columns)
    profile_deliveries(orders, "source_file", "ingested_at").write.mode("append").parquet(store)
    return profile_so_far(spark.read.parquet(store)).withColumnRenamed("delivery", "source_file")


def match_orders_without_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders as first delivered against orders as last delivered, matched by content alone, with the changed columns.

    This is how two exports are compared whose order numbers were lost or given anew. The changed cells per column,
    with five examples each, are written as a report.
    """
    path = output_dir(spark, "matched_orders")
    content = F.struct(*CONTENT)
    states = write_and_read(_orders(spark, base_dir).groupBy("order_id").agg(
        F.min_by(content, "ingested_at").alias("first"), F.max_by(content, "ingested_at").alias("last")), f"{path}/states")
    pairs = match_rows(states.select("order_id", "first.*"), states.select("order_id", "last.*"), "order_id", CONTENT)
    matched = write_and_read(pairs.withColumnsRenamed({"label_before": "order_before", "label_after": "order_after"}), f"{path}/matches")
    is_changed = {c: (F.lit(False), F.array_contains("changed", c)) for c in CONTENT}
    changed_cells(matched.where("size(changed) > 0"), F.col("order_before"), is_changed).write.parquet(f"{path}/changed_cells")
    return matched

"""Shared pieces of the named jobs: table loading, the shared output folder and small report writers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from dqengine.session import output_dir
from dqengine.sources.tables import load_table, read_table, write_and_read

__all__ = ["load_table", "read_table", "output_dir", "write_and_read", "write_json_report", "ORDERS", "CUSTOMERS", "PRODUCTS"]

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PRODUCTS = "catalog_products"


def write_json_report(spark: SparkSession, path: str, report: dict) -> str:
    """Write one report object as a single JSON line (one small file) to path and return the path."""
    spark.createDataFrame([(json.dumps(report, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)
    return path


def one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


ORDER_COLUMNS = ["order_id", "customer_id", "customer_name", "email", "city", "product", "category", "quantity", "unit_price",
                 "total_amount", "list_price", "order_date", "delivery_date", "status", "notes", "source_file", "ingested_at"]
ORDER_TEXT = [c for c in ORDER_COLUMNS if c not in ("quantity", "unit_price", "total_amount", "ingested_at")]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "city", "segment", "phone", "join_date"]
PRODUCT_COLUMNS = ["product", "category", "unit_price", "sku", "stock", "supplier"]
PRODUCT_TEXT = ["product", "category", "sku", "supplier"]


def normalized_sql(col: str) -> str:
    """SQL (DuckDB) of the load-time normalisation of one text column."""
    from dqengine.functions.nulls import NULL_TOKENS
    trimmed = f"regexp_replace(regexp_replace({col}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '^''+', '')"
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {trimmed} IN ({tokens}) THEN NULL ELSE {trimmed} END"


def loaded_sql(table: str, columns: list[str], text: list[str]) -> str:
    """SQL (DuckDB) selecting a table as loaded: text columns normalised, others as they are."""
    cols = ", ".join(f"{normalized_sql(c)} AS {c}" if c in text else c for c in columns)
    return f"SELECT {cols} FROM {table}"

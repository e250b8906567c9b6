"""Streaming jobs over the order table read as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.operators import catalog as CAT
from dqengine.operators import compare as CMP
from dqengine.operators import rules as R
from dqengine.plans.common import ORDERS, output_dir, read_table
from dqengine.sources.tables import table_path
from dqengine.streaming import orders as S


def _order_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(base_dir, ORDERS)
    return S.read_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def stream_clean_orders(spark: SparkSession, base_dir: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order rows cleaned row by row as they arrive and appended to a cleaned table."""
    out = output_dir(spark, "stream_clean_orders", run)
    stream = S.clean_orders_rows(_order_stream(spark, base_dir, max_files_per_trigger))
    S.run_to_table(stream, f"{out}/table", f"{out}/_checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{out}/table")


def stream_dedup_orders(spark: SparkSession, base_dir: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct order row written once, whatever micro-batches its copies arrive in."""
    out = output_dir(spark, "stream_dedup_orders", run)
    stream = _order_stream(spark, base_dir, max_files_per_trigger)
    S.run_distinct(stream, f"{out}/table", f"{out}/_checkpoint", "ingested_at")
    return S.read_distinct(spark, f"{out}/table", stream.schema)


def stream_violation_counts(spark: SparkSession, base_dir: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Violations per rule and ingest hour, updated while order rows arrive."""
    stream = _order_stream(spark, base_dir, max_files_per_trigger)
    rules = R.runnable_rules(R.rules_from_table(read_table(spark, base_dir, "quality_rules")), stream.columns)
    out = output_dir(spark, "stream_violation_counts", run)
    counts = S.hourly_violations(S.violation_events(stream, rules))
    S.run_updates(counts, f"{out}/updates", f"{out}/_checkpoint")
    current = S.latest_updates(spark, f"{out}/updates", ["rule_id", "window_start"], "violations", counts.schema)
    return current.where(F.col("violations") > 0)


def cell_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed cells per column between the latest order versions and their stream-cleaned rows.

    The stream cleaning is row-local, so the latest versions are cleaned and compared in one projection.
    """
    cols = ["customer_id", "customer_name", "email", "order_date", "delivery_date", "status"]
    orders = read_table(spark, base_dir, ORDERS).select("order_id", "ingested_at", *cols)
    cleaned = S.cleaned_columns()
    latest = CAT.latest_versions(orders, "order_id", "ingested_at").where(F.col("order_id") == cleaned["order_id"])
    return CMP.changed_cells(latest, F.col("order_id"), {c: (F.col(c), cleaned[c].cast("string")) for c in cols}, 5)

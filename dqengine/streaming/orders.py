"""Structured Streaming jobs over arriving order files.

Row-local cleaning needs no state; de-duplication compares arriving rows with the written table; violation
counting is a windowed aggregation whose updates are merged per micro-batch into a table. Every query has its own checkpoint, so a restart resumes where it stopped without losing or
repeating rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from dqengine.functions.dates import parse_date
from dqengine.functions.nulls import normalize_text, trim_nulls
from dqengine.functions.numbers import parse_money
from dqengine.functions.text import title_case
from dqengine.operators import rules as R
from dqengine.session import path_exists


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file, or a folder that part files are added to) as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches only this path: the stream source takes a plain path for a folder and refuses a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def cleaned_columns() -> dict[str, Column]:
    """Row-local order cleaning: ids normalised, names title-cased, e-mail lower-cased, dates and prices parsed."""
    return {
        "order_id": normalize_text(F.col("order_id")),
        "customer_id": normalize_text(F.col("customer_id")),
        "customer_name": title_case(normalize_text(F.col("customer_name"))),
        "email": F.lower(trim_nulls(F.col("email"))),
        "order_date": parse_date(normalize_text(F.col("order_date"))),
        "delivery_date": parse_date(normalize_text(F.col("delivery_date"))),
        "list_price_value": parse_money(normalize_text(F.col("list_price"))),
        "status": trim_nulls(F.col("status")),
        "ingested_at": F.col("ingested_at")}


def clean_orders_rows(df: DataFrame) -> DataFrame:
    return df.select(*[column.alias(name) for name, column in cleaned_columns().items()])


def run_distinct(stream: DataFrame, out: str, checkpoint: str, time: str, period: str = "month") -> None:
    """Process everything available now; each distinct row is written once, however late a copy arrives.

    The query keeps no state. Copies agree in `time` like in every other column, so the rows of a micro-batch are
    compared with those written before for the same periods only (a unit of date_trunc, the folders of the table).
    Shorter periods mean less to compare and more files. Each micro-batch has its own folder, which is written
    again if the batch is replayed after a failure.
    """
    when = F.coalesce(F.date_trunc(period, F.col(time)).cast("date"), F.lit("1970-01-01").cast("date"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates().withColumn("period", when)
        if path_exists(batch.sparkSession, out):
            periods = [r.period for r in batch.select(when.alias("period")).distinct().collect()]
            written = read_distinct(batch.sparkSession, out, batch.schema, keep_place=True).where(
                F.col("period").isin(periods) & (F.col("batch_id") < batch_id)).alias("written")
            same = reduce(and_, [F.col(f"new.`{c}`").eqNullSafe(F.col(f"written.`{c}`")) for c in batch.columns])
            rows = rows.alias("new").join(written, same, "left_anti")
        rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{out}/batch_id={batch_id}")

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_distinct(spark: SparkSession, out: str, schema: StructType, *, keep_place: bool = False) -> DataFrame:
    """The rows that run_distinct wrote, on request with the batch and period they lie under."""
    full = StructType([*schema.fields, StructField("batch_id", LongType()), StructField("period", DateType())])
    rows = spark.read.schema(full).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], full)
    return rows if keep_place else rows.drop("batch_id", "period")


def violation_events(df: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """(rule_id, event_time) for every row and rule whose condition holds, each rule on the row as given."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = {c: F.col(c) for c in df.columns}
    hits = F.array(*[F.when(R.compile_condition(r.tree, cols, types), F.lit(r.rule_id)) for r in rules])
    return df.select(F.explode(F.array_compact(hits)).alias("rule_id"), F.col("ingested_at"))


def hourly_violations(events: DataFrame) -> DataFrame:
    """Violations per rule and hour; late rows still count. The state is one number per rule and hour."""
    return (events.groupBy("rule_id", F.window("ingested_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("violations"))
            .select("rule_id", F.col("w.start").alias("window_start"), "violations"))


def run_to_table(stream: DataFrame, out: str, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now into Parquet files at `out` (exactly once through the checkpoint)."""
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode(mode).trigger(availableNow=True).start())
    q.awaitTermination()


def run_updates(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now in update mode; each micro-batch's updated rows go to their own
    folder keyed by batch id (rewritten identically if a batch is replayed after a failure)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_updates(spark: SparkSession, out: str, keys: list[str], value: str, schema: StructType | None = None) -> DataFrame:
    """Current value per key from the per-batch update folders: the value of the latest batch."""
    if schema is None:
        updates = spark.read.parquet(out)
    else:
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        updates = spark.read.schema(full).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], full)
    return updates.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))

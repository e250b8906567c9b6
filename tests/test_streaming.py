"""Streaming jobs equal their batch counterparts, restarts repeat nothing, upserts keep the newest row."""

import datetime as dt
import os
import shutil
import tempfile

from dqengine.operators import catalog as CAT
from dqengine.plans import streams
from dqengine.sources.tables import read_table
from dqengine.streaming import orders as S


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_clean_equals_batch(spark, sf0001):
    streamed = streams.stream_clean_orders(spark, sf0001)
    batch = S.clean_orders_rows(read_table(spark, sf0001, "shop_orders"))
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_stream_dedup_equals_distinct_rows(spark, sf0001):
    streamed = streams.stream_dedup_orders(spark, sf0001)
    assert _rows(streamed) == _rows(read_table(spark, sf0001, "shop_orders").dropDuplicates().select(*streamed.columns))


def test_stream_restart_repeats_nothing(spark, sf0001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(sf0001, "shop_orders.parquet"), os.path.join(src, "part-a.parquet"))
    schema = spark.read.parquet(os.path.join(src, "part-a.parquet")).schema
    stream = lambda: S.clean_orders_rows(S.read_stream(spark, src, schema))
    S.run_to_table(stream(), f"{out}/t", f"{out}/chk")
    first = spark.read.parquet(f"{out}/t").count()
    S.run_to_table(stream(), f"{out}/t", f"{out}/chk")
    assert spark.read.parquet(f"{out}/t").count() == first
    shutil.copy(os.path.join(sf0001, "shop_orders.parquet"), os.path.join(src, "part-b.parquet"))
    S.run_to_table(stream(), f"{out}/t", f"{out}/chk")
    assert spark.read.parquet(f"{out}/t").count() == 2 * first


def test_merge_latest_keeps_newest_and_ignores_replays(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    new = spark.createDataFrame([("o1", "late", t2), ("o2", "x", t1)], "order_id string, status string, ingested_at timestamp")
    old = spark.createDataFrame([("o1", "early", t1)], "order_id string, status string, ingested_at timestamp")
    CAT.merge_latest(spark, target, new, "order_id", "ingested_at")
    CAT.merge_latest(spark, target, old, "order_id", "ingested_at")
    CAT.merge_latest(spark, target, new, "order_id", "ingested_at")
    current = {r["order_id"]: r["status"] for r in CAT.read_latest(spark, target).collect()}
    assert current == {"o1": "late", "o2": "x"}
    CAT.merge_latest(spark, target, old, "order_id", "ingested_at", ("status",))
    assert {r["order_id"]: r["status"] for r in CAT.read_latest(spark, target).collect()} == {"o1": "early", "o2": "x"}


def test_latest_versions_move_rows_once(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("o1", "early", t1), ("o1", "early", t1), ("o1", "late", t2), ("o2", None, t1)]
    latest = CAT.latest_versions(spark.createDataFrame(rows, "order_id string, status string, ingested_at timestamp"), "order_id", "ingested_at")
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in latest.collect()} == {("o1", "late", t2, 2), ("o2", None, t1, 1)}


def test_merge_returns_the_latest_of_the_incoming_rows(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    rows = [spark.createDataFrame([("o1", s, dt.datetime(2024, m, 1))], "order_id string, status string, ingested_at timestamp") for s, m in (("late", 2), ("early", 1))]
    assert [CAT.merge_latest(spark, target, r, "order_id", "ingested_at").first()["status"] for r in rows] == ["late", "early"]
    assert CAT.read_latest(spark, target).first()["status"] == "late"


def test_late_rows_count_and_a_named_run_goes_on(spark, sf0001, tmp_path):
    """The table as four shuffled part files, one read per batch, gives what the whole table gives."""
    orders = read_table(spark, sf0001, "shop_orders")
    orders.repartition(4).write.parquet(str(tmp_path / "shop_orders.parquet"))
    read_table(spark, sf0001, "quality_rules").write.parquet(str(tmp_path / "quality_rules.parquet"))
    name = tmp_path.name
    for _ in range(2):
        found = streams.stream_dedup_orders(spark, str(tmp_path), f"{name}-dedup", 1)
        assert found.count() == orders.distinct().count()
        counts = streams.stream_violation_counts(spark, str(tmp_path), f"{name}-counts", 1)
        assert _rows(counts) == _rows(streams.stream_violation_counts(spark, sf0001))


def test_copies_in_later_batches_are_dropped_and_a_replayed_batch_repeats_nothing(spark, tmp_path):
    schema = "id string, at timestamp, size double"
    one, two = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)
    parts = [[("a", one, None), ("a", one, None), ("b", two, 1.0)], [("b", two, 1.0), ("b", two, 2.0), ("n", None, None)],
             [("n", None, None), ("a", one, None), ("a", two, None)]]
    out = str(tmp_path / "out")
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = S.read_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        S.run_distinct(stream, out, str(tmp_path / "checkpoint"), "at")
        found = S.read_distinct(spark, out, stream.schema)
        assert _rows(found) == _rows(spark.createDataFrame(sum(parts[:n + 1], []), schema).distinct())
    # Without the mark that the last batch was completed, it is processed again.
    os.remove(tmp_path / "checkpoint" / "commits" / "2")
    (tmp_path / "checkpoint" / "commits" / ".2.crc").unlink(missing_ok=True)
    S.run_distinct(stream, out, str(tmp_path / "checkpoint"), "at")
    assert _rows(S.read_distinct(spark, out, stream.schema)) == _rows(spark.createDataFrame(sum(parts, []), schema).distinct())

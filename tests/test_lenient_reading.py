"""Odd but valid input: report fields of other kinds, large and small numbers, session time zones, file lines."""
from pyspark.sql import functions as F
from dqengine.operators.charts import daily_average
from dqengine.operators.columns import as_text
from dqengine.sources.documents import json_records
from dqengine.sources.files import split_lines


def test_numbers_as_plain_text(spark):
    df = spark.createDataFrame([(12345678.5,), (0.0004,), (20000000.0,), (1.5,), (-0.0,)], "v double")
    assert [r[0] for r in df.select(as_text(df, "v")).collect()] == ["12345678.5", "0.0004", "20000000.0", "1.5", "0.0"]


def test_days_are_utc_in_any_session(spark):
    df = spark.sql("SELECT timestamp_seconds(s) AS t, 1 AS v FROM VALUES (82800), (90000), (180000) AS x(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        days = daily_average(df, "t", "v").select(F.col("day").cast("string"), "rows").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, days)) == [("1970-01-01", 1), ("1970-01-02", 1), ("1970-01-03", 1)]


def test_only_line_feeds_end_lines():
    assert split_lines("a\x85b\r\nc\n\nd\n") == ["a\x85b", "c", "", "d"]


def test_deep_objects_flatten_fully(spark):
    deep = '{"b":{"c":{"d":{"e":{"f":{"g":{"h":1}}}}}}}'
    records, _ = json_records(spark.createDataFrame([(1, f'[{{"a":{deep}}}]')], "doc_id long, body string"), flatten=True)
    assert [("a.b.c.d.e.f.g.h", "1")] == [(r.field, r.value) for r in records.collect()]

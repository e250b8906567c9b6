"""Cleaning, profiling and chart operators on small hand-made tables, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from dqengine.operators import charts as C
from dqengine.operators import clean as K
from dqengine.operators import compare as CMP
from dqengine.operators import profile as P
from dqengine.operators.columns import with_positions


def test_cluster_keys_merges_typos_and_case():
    counts = [("stationery", 500), ("sttaionery", 20), ("office", 400), ("ofifce", 15), ("offce", 9), ("audio", 100)]
    m = K.cluster_keys(counts)
    assert m["sttaionery"] == "stationery" and m["ofifce"] == "office" and m["offce"] == "office"
    assert m["audio"] == "audio"


def test_fuzzy_categories_title_cases_and_skips_wide_columns(spark):
    df = spark.createDataFrame([("Kitchen",)] * 5 + [("kichen",), (" KITCHEN ",), ("Audio",), (None,)], "category string")
    got = {r["raw"]: r["canonical"] for r in K.fuzzy_categories(df, "category").collect()}
    assert got == {"Kitchen": "Kitchen", "kichen": "Kitchen", " KITCHEN ": "Kitchen", "Audio": "Audio"}
    wide = spark.createDataFrame([(f"v{i}",) for i in range(60)], "category string")
    assert K.fuzzy_categories(wide, "category").where("raw != canonical").count() == 0


def test_clean_basic_steps(spark):
    rows = [("a", "1", None), ("a", "1", None), (None, None, None), ("b", None, None), ("c", "3", None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    cleaned, rep = K.clean_basic(df)
    assert (rep.rows_in, rep.rows_after_empty, rep.rows_after_dedup, rep.rows_out) == (5, 4, 3, 3)
    assert (rep.cols_in, rep.cols_after_empty, rep.cols_out) == (3, 2, 2)
    assert rep.dropped_columns == ["z"]
    assert sorted(tuple(r) for r in cleaned.collect()) == [("a", "1"), ("b", None), ("c", "3")]


def test_profile_basic_counts(spark):
    df = spark.createDataFrame([(1, "x"), (-2, "x"), (None, "y"), (4, None)], "n bigint, s string")
    got = {r["column_name"]: r for r in P.profile(df).collect()}
    assert got["n"]["null_count"] == 1 and got["n"]["negative_count"] == 1 and got["n"]["mean"] == 1.0
    assert got["n"]["distinct_count"] == 3 and got["s"]["distinct_count"] == 2
    assert got["s"]["null_pct"] == 25.0 and sorted(got["s"]["samples"]) == ["x", "y"]


def test_semantic_types(spark):
    rows = [(f"2024-01-{i % 28 + 1:02d}", str(i), "red" if i % 2 else "blue", f"free text number {i} " * 3) for i in range(40)]
    df = spark.createDataFrame(rows, "d string, n string, c string, t string")
    got = {r["column_name"]: r["semantic_type"] for r in P.semantic_types(df).collect()}
    assert got == {"d": "date", "n": "numeric", "c": "categorical", "t": "numeric"}


def test_date_column_detect_by_name_and_share(spark):
    df = spark.createDataFrame([("2024-01-05", "2024-01-07", "12"), ("nope", "05/01/2024", "13"), (None, "Jan 5", "14")],
                               "order_date string, when_seen string, num string")
    got = {r["column_name"]: r["is_date"] for r in P.date_column_detect(df).collect()}
    assert got == {"order_date": True, "when_seen": True, "num": False}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "v double")
    rows = C.histogram(df, "v", 10).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in C.histogram(flat, "v", 10).collect()] == [(1, 3.0, 3.0, 2)]
    assert C.histogram(spark.createDataFrame([(3.0,)], "v double"), "v", 10).count() == 0
    unit = C.histogram(flat, "v", 12, degenerate="unit").orderBy("bin").collect()
    assert len(unit) == 12 and unit[0]["count"] == 2


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    out = with_positions(df, [F.col("k")]).collect()
    assert sorted(r["pos"] for r in out) == list(range(1, 1001))
    assert all(r["pos"] == r["k"] + 1 for r in out)


def test_cell_diff_counts_changes(spark):
    a = spark.createDataFrame([("k1", "x", dt.date(2024, 1, 1)), ("k2", None, None)], "k string, s string, d date")
    b = spark.createDataFrame([("k1", "X", dt.date(2024, 1, 1)), ("k2", None, dt.date(2024, 1, 2))], "k string, s string, d date")
    got = {r["column_name"]: (r["changed"], r["examples"]) for r in CMP.cell_diff(a, b, "k", ["s", "d"]).collect()}
    assert got == {"s": (1, ["k1"]), "d": (1, ["k2"])}


def test_date_layout_mix(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-13-05",), ("05/01/2024",), ("Jan 5, 2024",), ("TBD",), (None,)],
                               "d string")
    got = {(r["layout"]): (r["values"], r["parsed"]) for r in P.date_layout_mix(df, ["d"]).collect()}
    assert got == {"iso": (2, 1), "numeric_day_or_month_first": (1, 1), "word_day_year": (1, 1), "other": (1, 0)}


def test_profile_sorts_only_the_lowest_hashes_for_samples(spark):
    df = spark.range(20000).select(F.concat(F.lit("v"), "id").alias("many"), F.concat(F.lit("w"), F.col("id") % 3).alias("few"), F.lit(None).cast("string").alias("none"))
    got = {r["column_name"]: r for r in P.distinct_and_samples(df, 8).collect()}
    lowest = [r["many"] for r in df.orderBy(F.xxhash64("many"), "many").limit(8).collect()]
    assert got.keys() == {"many", "few"}
    assert got["many"]["distinct_count"] == 20000 and sorted(got["many"]["samples"]) == sorted(lowest)
    assert got["few"]["distinct_count"] == 3 and sorted(got["few"]["samples"]) == ["w0", "w1", "w2"]


def test_storage_type_of_mixed_numbers(spark):
    rows = [("1", "1", "1", None, "99999999999999999999"), ("-2", "2.5e3", "x", None, "+7"), (None, ".5", "3", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = {r["column_name"]: (r["datatype"], r["non_numeric"]) for r in P.infer_storage_types(df).collect()}
    assert got == {"a": ("bigint", 0), "b": ("double", 0), "c": ("string", 1), "d": ("string", 0), "e": ("double", 0)}

"""Scalar parsers and text functions on small hand-made inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqengine.functions.dates import parse_date, parse_date_extended, parse_datetime_lenient
from dqengine.functions.nulls import normalize_nulls
from dqengine.functions.numbers import parse_money, parse_number_lenient


def _map(spark, fn, values, out_type="string"):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r["v"]: r["o"] for r in df.select("v", fn(F.col("v")).alias("o")).collect()}


# Mixed date texts and the dates they denote (day-first wins where both readings exist).
DATE_CASES = {
    "01/mar/2023": dt.date(2023, 3, 1), "17-mai-2022": dt.date(2022, 5, 17), "08-aout-2021": dt.date(2021, 8, 8),
    "2024-01-15": dt.date(2024, 1, 15), "July 4 2023": dt.date(2023, 7, 4), "2023/11/30": dt.date(2023, 11, 30),
    "15-Jun-2022": dt.date(2022, 6, 15), "18.06.2021": dt.date(2021, 6, 18), "09/09/2020": dt.date(2020, 9, 9),
    "10-10-2019": dt.date(2019, 10, 10), "15/01/2024": dt.date(2024, 1, 15), "20-feb-2024": dt.date(2024, 2, 20),
    "01/Apr/2024": dt.date(2024, 4, 1), "5-may-2024": dt.date(2024, 5, 5), "30-Nov-2024": dt.date(2024, 11, 30),
    "05/05/95": dt.date(1995, 5, 5), "07/04/2024": dt.date(2024, 4, 7), "03/15/2024": dt.date(2024, 3, 15),
    "9 Sep 2014": dt.date(2014, 9, 9), "Feb 20 2019": dt.date(2019, 2, 20), "Jul 4, 2023": dt.date(2023, 7, 4),
    "12/31/23": dt.date(2023, 12, 31), "20230123": dt.date(2023, 1, 23), "01-déc-2023": dt.date(2023, 12, 1),
    "02-févr-2024": dt.date(2024, 2, 2), "24-sept-2021": dt.date(2021, 9, 24), "1-ago-2024": dt.date(2024, 8, 1),
    "03-août-2024": dt.date(2024, 8, 3), "03-août-2024": dt.date(2024, 8, 3),
    "2024-13-45": None, "00/00/0000": None, "31/02/2024": None, "TBD": None, "Sept 5 2024": dt.date(2024, 9, 5), "Septe 5 2024": None, "12f": None,
}


def test_parse_date_layouts(spark):
    got = _map(spark, parse_date, list(DATE_CASES))
    assert got == DATE_CASES


def test_parse_date_extended_month_year(spark):
    got = _map(spark, parse_date_extended, ["Mar-2021", "mars-2020", "March-2019", "2024-01-15", "Foo-2020"])
    assert got == {"Mar-2021": dt.date(2021, 3, 1), "mars-2020": dt.date(2020, 3, 1), "March-2019": dt.date(2019, 3, 1),
                   "2024-01-15": dt.date(2024, 1, 15), "Foo-2020": None}


def test_parse_datetime_lenient(spark):
    got = _map(spark, parse_datetime_lenient, ["2024-01-15 10:20:30", "2024-01-15T10:20:30+02:00", "15/01/2024 1:2:3",
                                                "01/15/2024 10:00:00", "5-1-2024", "1-13-2024", "2024-01-15 24:00:00",
                                                "15-Jan-2024"])
    assert got == {"2024-01-15 10:20:30": dt.datetime(2024, 1, 15, 10, 20, 30),
                   "2024-01-15T10:20:30+02:00": dt.datetime(2024, 1, 15, 8, 20, 30),
                   "15/01/2024 1:2:3": dt.datetime(2024, 1, 15, 1, 2, 3), "01/15/2024 10:00:00": None,
                   "5-1-2024": dt.datetime(2024, 1, 5), "1-13-2024": dt.datetime(2024, 1, 13),
                   "2024-01-15 24:00:00": None, "15-Jan-2024": None}


# Price texts as typed into order files and the amounts they denote.
MONEY_CASES = {"USD 25.50": 25.5, "EUR 1200": 1200.0, "Free": 0.0, "GBP 99.99": 99.99, "12,50 €": 12.5,
               "1,299.99": 1299.99, "1.000,00": 1.0, "12f": None, "call for price": None, "€1200": 1200.0,
               "500€": 500.0, "₹5000": 5000.0, "¥12000": 12000.0, "$3000.00": 3000.0, "-50.00": -50.0,
               "USD -99": -99.0, "gratuit": 0.0, "1e5": None, ".5": 0.5}


def test_parse_money(spark):
    assert _map(spark, parse_money, list(MONEY_CASES)) == MONEY_CASES


def test_parse_number_lenient(spark):
    got = _map(spark, parse_number_lenient, ["abc12", "USD 25.50", "12,50 €", "1.299,99", "1-2", "Free", "-3"])
    assert got == {"abc12": 12.0, "USD 25.50": 25.5, "12,50 €": 12.5, "1.299,99": 1.29999, "1-2": None,
                   "Free": None, "-3": -3.0}


def test_normalize_nulls_tokens_and_apostrophes(spark):
    df = spark.createDataFrame([(" N/A ", 1), ("'007", 2), ("\tnull\n", 3), ("a null b", 4), (None, 5), ("'", 6)],
                               "s string, n int")
    got = {r["n"]: r["s"] for r in normalize_nulls(df).collect()}
    assert got == {1: None, 2: "007", 3: None, 4: "a null b", 5: None, 6: None}


@pytest.mark.parametrize("value", ["", " ", "NaN", "<NA>", "None"])
def test_every_token_is_null(spark, value):
    df = spark.createDataFrame([(value,)], "s string")
    assert normalize_nulls(df).first()["s"] is None


def test_loaded_text_loses_white_space_only_at_its_ends(spark):
    # The line separators after the space are no white space of this rule, so the space before them is an inner one.
    values = ["\t a b \r\n", "a  ", "a \u0085", " ''x", "' x", " \n", "' N/A", "'N/A ", None]
    df = normalize_nulls(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"))
    assert [r.v for r in df.orderBy("i").collect()] == ["a b", "a  ", "a \u0085", "x", " x", None, " N/A", None, None]


def test_loading_trims_every_text_once(spark):
    plan = normalize_nulls(spark.range(3).select(F.col("id").cast("string").alias("s")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("ltrim(") == 1

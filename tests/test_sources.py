"""Reading uploaded files, documents and rules files from small made-up inputs."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from dqengine.functions.numbers import round_nice
from dqengine.sources import documents as DOC
from dqengine.sources.encoded import decode


def test_decode_fallback():
    assert decode("café".encode("utf-8")) == ("utf-8", "café")
    assert decode("café".encode("latin-1")) == ("latin-1", "café")


def test_json_and_xml_documents(spark):
    docs = spark.createDataFrame([
        (1, '{"meta": {"v": 1}, "data": [{"a": 1, "b": {"x": "é"}}, {"a": 2, "c": null}]}'),
        (2, '[[1, "x"], [2]]'),
        (3, '[{"a": 1}, {"a": 2'),
    ], "doc_id bigint, body string")
    recs, invalid = DOC.json_records(docs)
    got = sorted((r["doc_id"], r["rec_no"], r["field"], r["value"]) for r in recs.collect())
    assert (1, 0, "b", '{"x":"é"}') in got and (1, 1, "b", None) in got and (1, 0, "c", None) in got
    assert (2, 1, "col_1", None) in got and (2, 0, "col_1", "x") in got
    assert [r["doc_id"] for r in invalid.collect()] == [3]
    xml = spark.createDataFrame([
        (7, '<export><orders><o id="1"><n> A &amp; B </n><s><c>x</c><c>y</c></s></o><o id="2"><n/></o></orders></export>'),
        (8, "<rows><r>"),
    ], "doc_id bigint, body string")
    xrecs, bad = DOC.xml_records(xml)
    xgot = sorted((r["rec_no"], r["field"], r["value"]) for r in xrecs.collect())
    assert xgot == [(0, "id", "1"), (0, "n", "A & B"), (0, "s", '{"c":["x","y"]}'), (1, "id", "2"), (1, "n", None),
                    (1, "s", None)]
    assert [r["doc_id"] for r in bad.collect()] == [8]


def test_json_values_keep_their_kind_and_spelling(spark):
    # Made-up documents: odd numbers, text that looks like JSON, and text after the end.
    bodies = {1: '[{"a":1.50,"b":1e3,"c":-0,"d":[1.0, {"z":true,"y":null}],"e":true}]', 2: '[{"a":1}] trailing', 3: '{"a":1} x',
              4: '{"note":"[draft]","items":[{"a":"{\\"k\\":1}"}]}', 5: '{"a":NaN}', 6: '{"rows":3,"data":[[], [null]]}', 7: None, 8: "7"}
    docs = spark.createDataFrame(list(bodies.items()), "doc_id long, body string")
    for flatten in (False, True):
        records, invalid = DOC.json_records(docs, flatten)
        assert sorted(tuple(r) for r in records.collect()) == [
            (1, 0, "a", "1.50"), (1, 0, "b", "1e3"), (1, 0, "c", "-0"), (1, 0, "d", '[1.0,{"z":true,"y":null}]'), (1, 0, "e", "true"),
            (4, 0, "a", '{"k":1}'), (6, 0, "col_0", None), (6, 1, "col_0", None)]
        assert sorted(r.doc_id for r in invalid.collect()) == [2, 3, 5, 7]


def test_round_nice(spark):
    df = spark.createDataFrame([(123.5,), (12.34,), (1.234,), (float("nan"),), (None,)], "v double")
    got = [r["o"] for r in df.select(round_nice("v").alias("o")).collect()]
    assert got == [124.0, 12.3, 1.23, 0.0, 0.0]


def test_flatten_json_records(spark):
    docs = spark.createDataFrame([(1, '[{"a": 1, "s": {"c": "x", "z": {"q": 2}}, "t": [1]}, {"a": 2, "s": null}]')],
                                 "doc_id bigint, body string")
    recs, _ = DOC.json_records(docs, flatten=True)
    got = sorted((r["rec_no"], r["field"], r["value"]) for r in recs.collect())
    assert got == [(0, "a", "1"), (0, "s", None), (0, "s.c", "x"), (0, "s.z.q", "2"), (0, "t", "[1]"),
                   (1, "a", "2"), (1, "s", None), (1, "s.c", None), (1, "s.z.q", None), (1, "t", None)]


def test_batch_restart_skips_files_reported_ok(spark):
    from dqengine.plans.ingest import batch_clean
    # Made-up uploaded lines: two good files and one whose header line is blank.
    lines = spark.createDataFrame([(1, "a.csv", 1, "id,name"), (1, "a.csv", 2, "1,ann"), (1, "a.csv", 3, "1,ann"),
                                   (2, "b.csv", 1, "  "), (2, "b.csv", 2, "x,y"),
                                   (3, "c.txt", 1, "k;v"), (3, "c.txt", 2, "1;2"), (3, "c.txt", 3, ";")],
                                  "file_id bigint, file_name string, line_no bigint, line string")
    first = batch_clean(lines, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    status = {r["file_id"]: (r["status"], r["rows_in"], r["rows_out"]) for r in first.collect()}
    assert status == {1: ("ok", 2, 1), 2: ("error", 1, None), 3: ("ok", 1, 1)}
    again = batch_clean(lines, tempfile.mkdtemp(prefix="run-", dir="/tmp"), previous_status=first)
    assert sorted(r["file_id"] for r in again.collect()) == [2]

"""Uploaded files and their context forms on small made-up files."""

import json
from pathlib import Path

import pytest

from dqengine.operators import forms
from dqengine.sources import writers as W

LINES = "file_id bigint, file_name string, line_no bigint, line string"


def test_json_rows_keep_repeated_names_and_escapes(spark):
    df = spark.createDataFrame([(["a", "a", "é"], ['q"\\', None, "x\ny"])], "h array<string>, v array<string>")
    text = df.select(W.json_line(df.h, df.v).alias("j")).first()["j"]
    assert json.JSONDecoder(object_pairs_hook=list).decode(text) == [("a", 'q"\\'), ("a", None), ("é", "x\ny")]


FORMS = ("file_id bigint, dataset_description string, no_negative_cols array<string>, identifier_cols array<string>, "
         "required_cols array<string>, range_rules array<struct<column:string,min:double,max:double>>, flag_only boolean")


def test_rules_of_forms(spark):
    given = spark.createDataFrame([
        (1, " sales ", [" Unit Price ", None, "", "a'b", "unit-price"], ["id", "id "], None, [("age", 0.0, 120.0), ("age", 5.0, None)], False),
        (2, None, ["x" * 101, "qty"], None, ["qty"], None, True), (3, None, None, None, None, None, None)], FORMS)
    rules = forms.form_rules(given)
    assert sorted((tuple(r) for r in rules.collect()), key=str) == sorted([
        (1, "no_negative", "unit-price", "user_no_negative_unit_price", "<", 0.0, "abs"),
        (1, "range_min", "age", "user_range_min_age", "<", 5.0, "flag"), (1, "range_max", "age", "user_range_max_age", ">", 120.0, "flag"),
        (1, "identifier", "id", None, None, None, None), (2, "no_negative", "qty", "user_no_negative_qty", "<", 0.0, "flag"),
        (2, "required", "qty", None, None, None, None)], key=str)
    files = {r["file_id"]: json.loads(r["value"]) for r in forms.rules_files(given, rules).collect()}
    assert files[1]["description"] == "sales" and files[3]["rules"] == []
    assert {r["condition"] for r in files[1]["rules"]} == {"df['unit-price'] < 0.0", "df['age'] < 5.0", "df['age'] > 120.0"}


@pytest.mark.parametrize("groups", [1, 3])
def test_named_batch_goes_on_with_files_not_yet_ok(spark, tmp_path, groups):
    from dqengine.plans.ingest import batch_clean_files
    lines = [(1, "a.csv", 1, "id,name"), (1, "a.csv", 2, "1,ann"), (2, "b.csv", 1, " "), (2, "b.csv", 2, "x"), (3, "c.csv", 2, "no header")]
    spark.createDataFrame(lines, LINES).write.parquet(str(tmp_path / "file_lines.parquet"))
    run = f"{tmp_path.name}-{groups}"
    first = sorted(tuple(r) for r in batch_clean_files(spark, str(tmp_path), run, groups).collect())
    assert [(r[0], r[2]) for r in first] == [(1, "ok"), (2, "error"), (3, "error")]
    assert sorted(tuple(r) for r in batch_clean_files(spark, str(tmp_path), run, groups).collect()) == first

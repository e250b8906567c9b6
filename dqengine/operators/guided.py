"""Cleaning of uploaded files by the context form sent with each, all files in one pass.

A form names columns that must not be negative, allowed ranges, identifiers and required columns. Each distinct
value of a column is read, judged and repaired once and counts as often as it occurs; medians and most frequent
values of all columns of all files come from one ranking. Per-column results then clean the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.functions.numbers import PLAIN_NUMBER_RE, parse_money
from dqengine.functions.nulls import normalize_text
from dqengine.operators.clean import PRICE_WORDS
from dqengine.operators.columns import top_k_per_group
from dqengine.operators.impute import IDENTITY_WORDS
from dqengine.operators.quantiles import group_medians
from dqengine.operators.uploads import file_cells, file_columns
from dqengine.sources.delimited import normalize_header_name
from dqengine.sources.tables import write_and_read
from dqengine.sources.writers import json_object, json_text

_ORDER = ("no_negative", "range_min", "range_max")
_RULES = "array<struct<turn:int,rule_id:string,op:string,bound:double,fix_action:string>>"
_JUDGED = "struct<number:double,broken:array<string>,flagged:boolean>"


def _has_word(name: Column, words: tuple[str, ...]) -> Column:
    return reduce(or_, [F.lower(name).contains(w) for w in words])


def _number(value: Column, is_price: Column) -> Column:
    return F.when(is_price, parse_money(value)).when(value.rlike(PLAIN_NUMBER_RE), value.try_cast("double"))


def _judged(number: Column, rules: Column) -> Column:
    """The number after all repairs, the rules it broke on the way, and whether one of them flags it."""
    def judge(so_far: Column, rule: Column) -> Column:
        broken = F.coalesce(F.when(rule["op"] == "<", so_far["number"] < rule["bound"]).otherwise(so_far["number"] > rule["bound"]), F.lit(False))
        repaired = F.when(broken & (rule["fix_action"] == "abs"), F.abs(so_far["number"])).otherwise(so_far["number"])
        return F.struct(repaired.alias("number"), F.when(broken, F.array_append(so_far["broken"], rule["rule_id"])).otherwise(so_far["broken"]).alias("broken"),
                        (so_far["flagged"] | (broken & (rule["fix_action"] == "flag"))).alias("flagged"))

    start = F.struct(number.alias("number"), F.array().cast("array<string>").alias("broken"), F.lit(False).alias("flagged"))
    return F.aggregate(F.coalesce(rules, F.array().cast(_RULES)), start.cast(_JUDGED), lambda a, r: judge(a, r).cast(_JUDGED))


def form_columns(rules: DataFrame) -> DataFrame:
    """(file_id, column_name, rules, is_identifier, is_required): what each form says of a column, by header-style name."""
    turn = F.array_position(F.array(*map(F.lit, _ORDER)), F.col("kind")).cast("int")
    rule = F.when(F.col("rule_id").isNotNull(), F.struct(turn, "rule_id", "op", "bound", "fix_action"))
    return rules.withColumn("column_name", normalize_header_name(F.col("column_name"))).groupBy("file_id", "column_name").agg(
        F.array_sort(F.collect_list(rule)).cast(_RULES).alias("rules"), F.max(F.col("kind") == "identifier").alias("is_identifier"),
        F.max(F.col("kind") == "required").alias("is_required"))


def guided_clean(rows: DataFrame, summary: DataFrame, forms: DataFrame, rules: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(columns, violations) of the files that have a form.

    rows and summary are files as `read_delimited` gives them, rules those of `form_rules`. columns has a row per
    file and column: missing, violations, filled, fill_number, fill_text and complete, and what `cleaned_rows`
    needs. Required columns that a file lacks are listed with complete false. violations counts broken rules by
    file, column and rule. Tables on the way are stored below `path`.
    """
    said = write_and_read(form_columns(rules), f"{path}/said")
    with_form = summary.join(forms.select("file_id").distinct(), "file_id", "left_semi")
    counts = write_and_read(file_cells(rows).join(with_form, "file_id", "left_semi").groupBy("file_id", "pos", "value").agg(F.count("*").alias("n")),
                            f"{path}/counts")
    other = counts.groupBy("file_id", "pos").agg(F.count_if(~F.col("value").rlike(PLAIN_NUMBER_RE)).alias("other"))
    columns = file_columns(with_form).join(with_form.select("file_id", "rows_kept"), "file_id").join(said, ["file_id", "column_name"], "left")
    is_price = _has_word(F.col("column_name"), PRICE_WORDS)
    columns = write_and_read(columns.join(other, ["file_id", "pos"], "left").withColumn("is_price", is_price)
                             .withColumn("is_number", F.coalesce(F.col("is_price") | (F.col("other") == 0), F.lit(False))), f"{path}/columns")
    values = counts.join(columns.select("file_id", "pos", "column_name", "is_price", "is_number", "rules"), ["file_id", "pos"])
    values = values.withColumn("judged", F.when(F.col("is_number"), _judged(_number(F.col("value"), F.col("is_price")), F.col("rules"))))
    values = write_and_read(values.select("file_id", "pos", "column_name", "is_number", "n", "value", "judged.number", "judged.broken"), f"{path}/values")
    known = ~F.col("is_number") | F.col("number").isNotNull()
    stats = values.groupBy("file_id", "pos").agg(F.sum(F.when(known, F.col("n"))).alias("known"),
                                                 F.sum(F.coalesce(F.size("broken"), F.lit(0)) * F.col("n")).alias("violations"))
    numbers = values.where("is_number and number is not null").groupBy("file_id", "pos", F.col("number").alias("v")).agg(F.sum("n").alias("n"))
    medians = group_medians(numbers, ["file_id", "pos"])
    modes = top_k_per_group(values.where("not is_number"), ["file_id", "pos"], [F.desc("n"), F.asc("value")], 1).select("file_id", "pos", F.col("value").alias("mode"))
    full = (columns.join(stats, ["file_id", "pos"], "left").join(medians, ["file_id", "pos"], "left").join(modes, ["file_id", "pos"], "left")
            .withColumn("missing", F.col("rows_kept") - F.coalesce("known", F.lit(0))))
    fills = (F.col("missing") > 0) & ~_has_word(F.col("column_name"), IDENTITY_WORDS) & ~F.coalesce("is_identifier", F.lit(False))
    full = full.withColumn("fill_number", F.when(fills, F.col("median"))).withColumn("fill_text", F.when(fills, F.col("mode")))
    is_filled = F.col("fill_number").isNotNull() | F.col("fill_text").isNotNull()
    full = full.select("file_id", "pos", "column_name", "missing", F.coalesce("violations", F.lit(0)).alias("violations"),
                       F.when(is_filled, F.col("missing")).otherwise(0).alias("filled"), "fill_number", "fill_text",
                       F.when(F.col("is_required"), F.col("missing") == 0).alias("complete"), "is_price", "is_number", "rules")
    lacking = said.where("is_required").join(with_form, "file_id", "left_semi").join(columns, ["file_id", "column_name"], "left_anti")
    lacking = lacking.select("file_id", "column_name", F.lit(False).alias("complete"))
    broken = (values.select("file_id", "column_name", F.explode("broken").alias("rule_id"), "n").groupBy("file_id", "column_name", "rule_id")
              .agg(F.sum("n").alias("violations")))
    return write_and_read(full.unionByName(lacking, allowMissingColumns=True), f"{path}/result"), broken


def cleaned_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """(file_id, line_no, value): each row of the guided files as a JSON object, repaired and filled.

    Columns with flagged values get a boolean FLAG_<column> after the others.
    """
    per_file = columns.where("pos is not null").groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
        "pos", "column_name", "is_price", "is_number", "rules", "fill_number", "fill_text", "violations"))).alias("columns"))
    cells = F.arrays_zip(F.col("columns").alias("c"), F.transform("values", normalize_text).alias("v"))
    judged = F.transform(cells, lambda z: F.struct(z["c"].alias("c"), z["v"].alias("v"), F.when(
        z["c"]["is_number"], _judged(_number(z["v"], z["c"]["is_price"]), z["c"]["rules"])).alias("j")))
    made = rows.join(per_file, "file_id").select("file_id", "line_no", judged.alias("cells"))
    value = F.transform("cells", lambda z: F.when(z["c"]["is_number"], json_text(F.coalesce(z["j"]["number"], z["c"]["fill_number"])))
                        .otherwise(json_text(F.coalesce(z["v"], z["c"]["fill_text"]))))
    can_flag = F.filter("cells", lambda z: (z["c"]["violations"] > 0) & F.exists(z["c"]["rules"], lambda r: r["fix_action"] == "flag"))
    names = F.concat(F.transform("cells", lambda z: z["c"]["column_name"]), F.transform(can_flag, lambda z: F.concat(F.lit("FLAG_"), z["c"]["column_name"])))
    return made.select("file_id", "line_no", json_object(names, F.concat(value, F.transform(can_flag, lambda z: z["j"]["flagged"].cast("string")))).alias("value"))

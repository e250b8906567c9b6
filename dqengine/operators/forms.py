"""Context forms sent with uploads, turned into validation rules and column roles for all forms at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.operators.columns import as_text

_NAME = r"(?U)^[\p{L}\p{N}_\s-]+\z"
_LONGEST_NAME = 100
_RULE = "struct<kind:string,column_name:string,rule_id:string,op:string,bound:double,fix_action:string>"


def _trim(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")


def _names(column: str) -> Column:
    """The trimmed names of a list; null and blank entries are ignored."""
    trimmed = F.transform(F.coalesce(F.col(column), F.array().cast("array<string>")), _trim)
    return F.filter(trimmed, lambda n: n.isNotNull() & (n != ""))


def _rule(kind: str, name: Column, op: str, bound: Column, action: str) -> Column:
    lower = F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    action = F.when(F.coalesce(F.col("flag_only"), F.lit(False)), F.lit("flag")).otherwise(F.lit(action))
    return F.struct(F.lit(kind), name, F.concat(F.lit(f"user_{kind}_"), F.regexp_replace(lower, "[^a-z0-9]+", "_")), F.lit(op),
                    bound.cast("double"), action).cast(_RULE)


def form_rules(forms: DataFrame) -> DataFrame:
    """(file_id, kind, column_name, rule_id, op, bound, fix_action) for every form.

    Columns declared never negative are repaired with abs, values outside a declared range are flagged, and
    flag_only turns every repair into a flag. Names with other characters than letters, digits, '_', '-' and
    white space, or longer than 100 bytes, give no rule, and of rules of a form that share an id the last one
    counts. Identifier and required columns are listed with their kind and no rule.
    """
    none = F.array().cast(f"array<{_RULE}>")
    negative = F.transform(_names("no_negative_cols"), lambda n: _rule("no_negative", n, "<", F.lit(0), "abs"))
    ranges = F.flatten(F.transform("range_rules", lambda r: F.array(
        F.when(r["min"].isNotNull(), _rule("range_min", _trim(r["column"]), "<", r["min"], "flag")),
        F.when(r["max"].isNotNull(), _rule("range_max", _trim(r["column"]), ">", r["max"], "flag")))))
    listed = F.filter(F.concat(negative, F.coalesce(ranges, none)), lambda r: r.isNotNull() & r["column_name"].rlike(_NAME)
                      & (F.octet_length(r["column_name"]) <= _LONGEST_NAME))
    rules = forms.select("file_id", F.posexplode(listed).alias("at", "r")).groupBy("file_id", "r.rule_id").agg(F.max_by("r", "at").alias("r"))

    def role(column: str, kind: str) -> DataFrame:
        return forms.select("file_id", F.explode(_names(column)).alias("column_name")).distinct().select(
            "file_id", F.lit(kind).alias("kind"), "column_name", F.lit(None).cast("string").alias("rule_id"),
            F.lit(None).cast("string").alias("op"), F.lit(None).cast("double").alias("bound"), F.lit(None).cast("string").alias("fix_action"))

    return rules.select("file_id", "r.*").unionByName(role("identifier_cols", "identifier")).unionByName(role("required_cols", "required"))


def rules_files(forms: DataFrame, rules: DataFrame) -> DataFrame:
    """(file_id, value): one JSON rules file per form, with its description and conditions of the rule grammar."""
    condition = F.concat(F.lit("df['"), F.col("column_name"), F.lit("'] "), F.col("op"), F.lit(" "), as_text(rules, "bound"))
    made = rules.where("rule_id is not null").groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
        "rule_id", F.col("kind").alias("type"), F.col("column_name").alias("column"), condition.alias("condition"), "fix_action",
        F.lit("form").alias("source")))).alias("rules"))
    described = forms.groupBy("file_id").agg(F.max(_trim(F.col("dataset_description"))).alias("description"))
    whole = described.join(made, "file_id", "left")
    return whole.select("file_id", F.to_json(F.struct("description", F.coalesce("rules", F.array().cast(made.schema["rules"].dataType)).alias("rules"))).alias("value"))

"""Uploaded delimited files taken one by one but processed together: column types, dates, charts and digests per file.

Kept rows of all files stand in one table (file_id, line_no, values); their cells in long form are grouped by
file and column, so one job serves any number of files and a large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.functions.dates import MONTH_ABBR, parse_date_extended
from dqengine.functions.nulls import normalize_text
from dqengine.operators.columns import with_positions
from dqengine.operators.profile import chart_types

# Names of columns that hold dates in reference files.
REFERENCE_DATE_NAMES = (
    "date", "day", "time", "datetime", "timestamp", "birthday", "birth", "birth_date", "birthdate", "created", "created_at",
    "updated", "updated_at", "last_update", "delivery", "delivery_date", "order", "order_date", "signup", "signup_date",
    "expiry", "expiry_date", "start_date", "end_date", "due_date", "duedate", "close_date", "closedate", "opendate",
    "saledate", "ship_date", "shipdate")
FRENCH_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre", "novembre",
                 "décembre")
_NUMERIC_DATE = r"[0-9]{1,4}[/.-][0-9]{1,2}[/.-][0-9]{2,4}"
_MONTH_WORD = r"(?iu)(?<![\p{L}\p{N}_])(?:" + "|".join(MONTH_ABBR + FRENCH_MONTHS) + r")(?![\p{L}\p{N}_])"

DIGEST_ROWS = 80


def file_columns(summary: DataFrame) -> DataFrame:
    """(file_id, pos, column_name) of every header name."""
    return summary.select("file_id", F.posexplode("header").alias("pos", "column_name"))


def file_cells(rows: DataFrame) -> DataFrame:
    """(file_id, line_no, pos, value) of every cell that holds something once null tokens are read as nothing."""
    cells = rows.select("file_id", "line_no", F.posexplode("values").alias("pos", "value"))
    return cells.withColumn("value", normalize_text("value")).where("value is not null")


def chart_suggestions(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per file: a pie and a doughnut of its first categorical column and a histogram of its first numeric one."""
    counts = file_cells(rows).groupBy("file_id", "pos", "value").agg(F.count(F.lit(1)).alias("n"))
    typed = chart_types(counts, ["file_id", "pos"]).join(file_columns(summary), ["file_id", "pos"])

    def first(kind: str):
        return F.min_by("column_name", F.when(F.col("semantic_type") == kind, F.col("pos")))

    def suggestion(name: str, chart: str, column: str, title: str):
        return F.when(F.col(column).isNotNull(), F.struct(
            F.lit(name).alias("suggestion"), F.lit(chart).alias("chart_type"), F.col(column).alias("column_name"),
            F.format_string(title, column).alias("title")))

    found = typed.groupBy("file_id").agg(first("categorical").alias("c"), first("numeric").alias("n"))
    return found.select("file_id", F.inline(F.array_compact(F.array(
        suggestion("s1", "pie", "c", "Pie: %s (count)"), suggestion("s2", "doughnut", "c", "Doughnut: %s (count)"),
        suggestion("s3", "histogram", "n", "Histogram: %s")))))


def file_date_columns(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per file and column: whether its name or more than 40 % of its values say date, and how many values parse."""
    value = F.col("value")
    counts = file_cells(rows).groupBy("file_id", "pos", "value").agg(F.count(F.lit(1)).alias("n"))

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    stats = counts.groupBy("file_id", "pos").agg(
        F.sum("n").alias("non_null"), total(value.rlike(_NUMERIC_DATE)).alias("numeric"),
        total(value.rlike(_MONTH_WORD)).alias("words"), total(parse_date_extended(value).isNotNull()).alias("parsed"))
    every = file_columns(summary).join(stats, ["file_id", "pos"], "left").fillna(0, ["non_null", "numeric", "words", "parsed"])
    is_date = F.col("column_name").isin(*REFERENCE_DATE_NAMES) | (F.greatest("numeric", "words") * 10 > F.col("non_null") * 4)
    return every.select("file_id", "pos", "column_name", is_date.alias("is_date"), "non_null",
                        F.when(is_date, F.col("parsed")).alias("parsed"))


def file_digest(rows: DataFrame, summary: DataFrame, size: int = DIGEST_ROWS) -> DataFrame:
    """Every file as text blocks of `size` rows each, with the file's header, total rows and the rows still to come."""
    line = F.array_join("values", " | ", "")
    placed = with_positions(rows.select("file_id", "line_no", line.alias("line")), [F.col("file_id"), F.col("line_no")])
    starts = placed.groupBy("file_id").agg(F.min("pos").alias("first"))
    blocks = (placed.join(starts, "file_id").withColumn("block", F.floor((F.col("pos") - F.col("first")) / size) + 1)
              .groupBy("file_id", "block").agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("part")))
    total = F.col("rows_kept")
    shown = F.coalesce(F.size("part"), F.lit(0))
    block = F.coalesce("block", F.lit(1)).cast("bigint")
    return summary.join(blocks, "file_id", "left").select(
        "file_id", block.alias("block"), total.alias("total_rows"), F.size("header").alias("cols"),
        F.array_join("header", " | ").alias("header"), F.when(F.col("part").isNull(), 0).otherwise(shown).alias("shown"),
        F.when(F.col("part").isNull(), total).otherwise(total - (block - 1) * size - shown).alias("more"),
        F.coalesce(F.transform("part", lambda r: r["line"]), F.array().cast("array<string>")).alias("lines"))

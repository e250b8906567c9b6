"""Uploaded files read from storage into the line table the delimited reader consumes.

Files are read as binary (one row per file) and decoded by their byte-order mark or the bytes they hold; each file is split into numbered lines. Files are independent, so Spark spreads them over
the cluster; a single file is bounded by the upload size limit.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.sources.encoded import decode

LINES_SCHEMA = "file_id bigint, file_name string, encoding string, line_no bigint, line string"


def split_lines(text: str) -> list[str]:
    """Lines ended by a line feed, with or without a carriage return; no other character ends a line."""
    lines = text.replace("\r\n", "\n").split("\n")
    return lines[:-1] if lines[-1] == "" else lines


def _lines(batches):
    for pdf in batches:
        out = []
        for file_id, name, content in zip(pdf["file_id"], pdf["file_name"], pdf["content"]):
            enc, text = decode(bytes(content))
            for i, line in enumerate(split_lines(text or ""), start=1):
                out.append((int(file_id), name, enc, i, line))
        yield pd.DataFrame(out, columns=["file_id", "file_name", "encoding", "line_no", "line"])


def read_uploaded_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Lines of every file below path matching glob: file_id, file_name, encoding, line_no, line."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
                     "content"))
    return files.mapInPandas(_lines, LINES_SCHEMA)


RULES_FILE_SCHEMA = ("rules array<struct<rule_id:string,description:string,type:string,column:string,condition:string,"
                     "fix_action:string,fix_value:string,source:string,justification:string>>")


def load_rules_file(spark: SparkSession, path: str) -> DataFrame:
    """Rules of a JSON rules file (key 'rules') as a rules table; an unreadable file gives no rules."""
    raw = spark.read.option("multiLine", True).schema(RULES_FILE_SCHEMA).json(path)
    return raw.select(F.explode_outer("rules").alias("r")).where(F.col("r").isNotNull()).select(
        F.col("r.rule_id").alias("rule_id"), F.col("r.description").alias("description"),
        F.col("r.type").alias("rule_type"), F.col("r.column").alias("column_name"), F.col("r.condition").alias("condition"),
        F.col("r.fix_action").alias("fix_action"), F.col("r.fix_value").alias("fix_value"),
        F.coalesce(F.col("r.source"), F.lit("custom")).alias("source"),
        F.coalesce(F.col("r.justification"), F.lit("")).alias("justification"))

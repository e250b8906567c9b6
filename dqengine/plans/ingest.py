"""Jobs over uploaded files: delimited text, JSON and XML documents, format conversion, batch cleaning."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.functions.dates import parse_date
from dqengine.functions.nulls import normalize_text
from dqengine.functions.numbers import parse_money
from dqengine.functions.text import EMAIL_WORDS, GEO_WORDS, NAME_WORDS, title_case
from dqengine.operators.clean import PRICE_WORDS
from dqengine.operators.profile import DATE_NAME_WORDS
from dqengine.plans.common import output_dir, read_table, write_and_read
from dqengine.session import path_exists
from dqengine.sources import delimited as DL
from dqengine.sources import documents as DOC
from dqengine.sources.encoded import file_records
from dqengine.sources import writers as W

TARGETS = ("csv", "txt", "json", "xml")


def ingest_delimited_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: delimiter, normalised header and kept/skipped/padded line counts.

    Writes each file's kept rows as JSON records with its header names, below rows/file_id=N.
    """
    rows, summary = DL.read_delimited(read_table(spark, base_dir, "file_lines"))
    out = output_dir(spark, "ingest_delimited")
    named = rows.join(summary.select("file_id", "header"), "file_id")
    named.select("file_id", W.json_line(F.col("header"), F.col("values")).alias("value")).write.partitionBy("file_id").text(f"{out}/rows")
    return summary.select("file_id", "delimiter", "header", "rows_kept", "rows_skipped", "rows_padded")


def ingest_encoded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of uploaded delimited files given as raw bytes, whatever their encoding; a record may span lines.

    Writes each file's records as JSON with its header names below rows/raw_id=N, and a list of the files that
    cannot be decoded.
    """
    out = output_dir(spark, "ingest_encoded")
    records, malformed = file_records(read_table(spark, base_dir, "raw_files"))
    malformed.write.parquet(f"{out}/malformed")
    lines = records.select(F.col("raw_id").alias("file_id"), F.lit(None).cast("string").alias("file_name"), F.col("record_no").alias("line_no"),
                           F.col("text").alias("line"))
    rows, summary = DL.read_delimited(lines, padded=False)
    encodings = records.select(F.col("raw_id").alias("file_id"), "encoding").distinct()
    named = rows.join(summary.select("file_id", "header"), "file_id").join(encodings, "file_id")
    read = write_and_read(named.select(F.col("file_id").alias("raw_id"), F.col("line_no").alias("record_no"), "encoding", "header",
                                       F.transform("values", normalize_text).alias("cells")), f"{out}/records")
    read.select("raw_id", W.json_line(F.col("header"), F.col("cells")).alias("value")).write.partitionBy("raw_id").text(f"{out}/rows")
    return read


def _docs(spark: SparkSession, base_dir: str, fmt: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_docs").where(F.col("format") == fmt).select("doc_id", "body")


def ingest_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of uploaded JSON documents in long form; invalid documents are written apart."""
    records, invalid = DOC.json_records(_docs(spark, base_dir, "json"))
    invalid.write.parquet(f"{output_dir(spark, 'ingest_json')}/invalid")
    return records


def ingest_json_flattened(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of uploaded JSON documents with nested objects flattened to dotted field names."""
    records, _ = DOC.json_records(_docs(spark, base_dir, "json"), flatten=True)
    return records


def ingest_xml_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of uploaded XML documents in long form; malformed documents are written apart."""
    records, malformed = DOC.xml_records(_docs(spark, base_dir, "xml"))
    malformed.write.parquet(f"{output_dir(spark, 'ingest_xml')}/malformed")
    return records


def convert_file_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded file converted to csv, txt, json and xml except its own format; one output per
    converted file and target, written in one partitioned pass."""
    rows, summary = DL.read_delimited(read_table(spark, base_dir, "file_lines"))
    summary = summary.withColumn("source_format", F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1)))
    targets = spark.createDataFrame([(t,) for t in TARGETS], "target_format string")
    plan = summary.crossJoin(targets)
    status = plan.select("file_id", "target_format", "source_format",
                         F.when(F.col("source_format") == F.col("target_format"), "refused").otherwise("converted").alias("status"),
                         F.when(F.col("source_format") == F.col("target_format"), F.lit(0)).otherwise(F.col("rows_kept"))
                         .cast("bigint").alias("rows_written"))
    todo = status.where(F.col("status") == "converted").select("file_id", "target_format").join(
        summary.select("file_id", "header"), "file_id")
    body = rows.join(todo, "file_id")
    t = F.col("target_format")
    line = (F.when(t == "csv", W.delimited_line(F.col("values"), ","))
            .when(t == "txt", W.delimited_line(F.col("values"), "\t"))
            .when(t == "json", W.json_line(F.col("header"), F.col("values")))
            .otherwise(W.xml_row(F.col("header"), F.col("values"))))
    data = body.select("file_id", "target_format", "line_no", line.alias("value"))
    head = todo.where(t != "json").select(
        "file_id", "target_format", F.lit(0).cast("bigint").alias("line_no"),
        F.when(t == "csv", W.delimited_line(F.col("header"), ",")).when(t == "txt", W.delimited_line(F.col("header"), "\t"))
        .otherwise(F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<rows>')).alias("value"))
    tail = todo.where(t == "xml").select("file_id", "target_format", F.lit(1 << 62).cast("bigint").alias("line_no"),
                                         F.lit("</rows>").alias("value"))
    allrows = data.unionByName(head).unionByName(tail)
    out = output_dir(spark, "convert")
    (allrows.repartition("file_id", "target_format").sortWithinPartitions("file_id", "target_format", "line_no")
     .select("file_id", "target_format", "value").write.partitionBy("file_id", "target_format").text(f"{out}/files"))
    return status


def _normalize_cell(name, v):
    """Cell cleaning by column name, as an expression over the (header name, value) pair."""
    n = F.lower(F.regexp_replace(name, "[- ]", "_"))
    is_email = sum((n.contains(w).cast("int") for w in EMAIL_WORDS), F.lit(0)) > 0
    is_title = sum((n.contains(w).cast("int") for w in GEO_WORDS + NAME_WORDS), F.lit(0)) > 0
    is_date = sum(((n == k) | n.startswith(k + "_") | n.endswith("_" + k) | n.contains(f"_{k}_")).cast("int")
                  for k in DATE_NAME_WORDS) > 0
    is_price = sum((n.contains(w).cast("int") for w in PRICE_WORDS), F.lit(0)) > 0
    return (F.when(is_email, F.lower(v)).when(is_title, title_case(v))
            .when(is_date, F.coalesce(F.date_format(parse_date(v), "yyyy-MM-dd"), v))
            .when(is_price, F.coalesce(parse_money(v).cast("string"), v)).otherwise(v))


def batch_clean(lines: DataFrame, out: str, previous_status: DataFrame | None = None) -> DataFrame:
    """Clean every uploaded file on its own, set-wise over all files at once.

    Per file: null tokens, empty rows, empty columns, duplicate rows, sparse rows (< half filled) and
    sparse columns (< 30 % filled) are removed and cells cleaned by column name; a file whose header
    line is blank is an error. Files already reported ok in previous_status are skipped, so a restarted
    batch only redoes the rest. Writes each cleaned file below out/cleaned/file_id=N and the status table.
    """
    if previous_status is not None:
        done = previous_status.where(F.col("status") == "ok").select("file_id")
        lines = lines.join(done, "file_id", "left_anti")
    rows, summary = DL.read_delimited(lines)
    summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
    ok_files = summary.where(~F.col("header_blank")).select("file_id", "header")
    v = rows.join(ok_files, "file_id").select("file_id", "line_no", "header",
                                              F.transform("values", lambda x: normalize_text(x)).alias("v"))
    v = v.where(F.exists("v", lambda x: x.isNotNull()))
    idx = v.select("file_id", F.posexplode("v").alias("i", "x")).groupBy("file_id", "i").agg(F.count("x").alias("nn"))
    keep1 = idx.where(F.col("nn") > 0).groupBy("file_id").agg(F.array_sort(F.collect_list("i")).alias("k1"))
    v = v.join(keep1, "file_id").select("file_id", "line_no", F.transform("k1", lambda i: F.col("header")[i]).alias("header"),
                                        F.transform("k1", lambda i: F.col("v")[i]).alias("v"))
    v = v.dropDuplicates(["file_id", "v"])
    c = F.size("header")
    v = v.where(F.size(F.filter("v", lambda x: x.isNotNull())) >= F.greatest(F.lit(1), F.floor(c * 0.5)))
    per_col = v.select("file_id", F.posexplode("v").alias("i", "x")).groupBy("file_id", "i").agg(F.count("x").alias("nn"))
    nrows = v.groupBy("file_id").agg(F.count(F.lit(1)).alias("r"))
    keep2 = (per_col.join(nrows, "file_id").where(F.col("nn") >= F.greatest(F.lit(1), F.floor(F.col("r") * 0.3)))
             .groupBy("file_id").agg(F.array_sort(F.collect_list("i")).alias("k2")))
    v = v.join(keep2, "file_id").select("file_id", "line_no", F.transform("k2", lambda i: F.col("header")[i]).alias("header"),
                                        F.transform("k2", lambda i: F.col("v")[i]).alias("v"))
    cleaned = v.select("file_id", "line_no", "header", F.transform(F.arrays_zip(F.col("header").alias("h"), F.col("v").alias("x")),
                                                                   lambda z: _normalize_cell(z["h"], z["x"])).alias("values"))
    cleaned = cleaned.dropDuplicates(["file_id", "values"])
    written = write_and_read(cleaned, f"{out}/cleaned", ["file_id"])
    sizes = written.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_out"), F.max(F.size("header")).cast("int").alias("cols_out"))
    status = summary.join(sizes, "file_id", "left").select(
        "file_id", "file_name", F.when(F.col("header_blank"), "error").otherwise("ok").alias("status"),
        F.when(F.col("header_blank"), F.lit("header line is blank")).alias("message"),
        F.col("rows_kept").alias("rows_in"),
        F.when(F.col("header_blank"), F.lit(None)).otherwise(F.coalesce("rows_out", F.lit(0))).cast("bigint").alias("rows_out"),
        F.when(F.col("header_blank"), F.lit(None)).otherwise(F.coalesce("cols_out", F.lit(0))).cast("int").alias("cols_out"))
    stored = write_and_read(status, f"{out}/status")
    summary.unpersist()
    return stored


def batch_clean_files(spark: SparkSession, base_dir: str, run: str | None = None, groups: int = 1) -> DataFrame:
    """One status row per uploaded file after cleaning each file on its own.

    Files are cleaned in `groups` steps, and each step's statuses are recorded when it ends. A later call with
    the same run name skips the files that are recorded as ok.
    """
    lines = read_table(spark, base_dir, "file_lines")
    out = output_dir(spark, "batch_clean", run)
    schema = "file_id bigint, file_name string, status string, message string, rows_in bigint, rows_out bigint, cols_out int"

    def recorded() -> DataFrame | None:
        return spark.read.schema(schema).parquet(f"{out}/recorded/*") if path_exists(spark, f"{out}/recorded") else None

    for group in range(groups):
        step = uuid.uuid4().hex
        part = lines.where(F.pmod(F.xxhash64("file_id"), F.lit(groups)) == group)
        done = recorded()
        status = batch_clean(part, f"{out}/{step}", done)
        headless = part.groupBy("file_id").agg(F.min("file_name").alias("file_name"), F.min("line_no").alias("first")).where("first > 1")
        headless = headless.select("file_id", "file_name", F.lit("error").alias("status"), F.lit("no header line").alias("message"),
                                   F.lit(0).cast("bigint").alias("rows_in"), F.lit(None).cast("bigint").alias("rows_out"),
                                   F.lit(None).cast("int").alias("cols_out"))
        status.unionByName(headless).write.parquet(f"{out}/recorded/{step}")
    every = recorded()
    best = every.groupBy("file_id").agg(F.max_by(F.struct(*every.columns[1:]), F.col("status")).alias("s"))
    return best.select("file_id", "s.*")

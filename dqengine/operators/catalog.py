"""Catalogue operations: dataset search pages, table digests, previews, latest versions and column records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.operators.columns import as_text, q
from dqengine.session import output_dir
from dqengine.sources.tables import write_and_read

PAGE_SIZE = 20


def search_page(df: DataFrame, text: str, fields: list[str], equals: dict[str, object], order: list[Column],
                page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Rows where `text` occurs (any case) in one of `fields` and every equals[c] matches exactly,
    ordered, with positions; returns page `page` of `size` rows plus total_matches.

    The page is an ordered limit of page*size rows (each partition keeps its best page*size), so deep
    catalogues are never sorted in one task.
    """
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.lower(q(f)).contains(text.lower())
    for c, v in equals.items():
        cond = cond & (q(c) == F.lit(v))
    matches = df.where(cond)
    total = matches.agg(F.count(F.lit(1)).alias("total_matches"))
    head = matches.orderBy(*order).limit(page * size)
    from pyspark.sql import Window
    ranked = head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("pos") > (page - 1) * size).crossJoin(total)


def digest_budget(n_tables: int) -> int:
    """Rows shown per table: 80 for one table, 50 for two, 35 for three, 25 for four or more."""
    return {1: 80, 2: 50, 3: 35}.get(n_tables, 25)


def table_digest(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, cols, shown rows (budget by number of tables), more rows, and the shown rows
    rendered as values joined by ' | ' (NULL as empty)."""
    budget = digest_budget(len(tables))
    parts = []
    for name, df in tables.items():
        rendered = F.concat_ws(" | ", *[F.coalesce(as_text(df, c), F.lit("")) for c in df.columns])
        sample = df.limit(budget).agg(F.collect_list(rendered).alias("sample"))
        count = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(count.crossJoin(sample).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("cols"),
            F.least(F.col("rows"), F.lit(budget)).cast("int").alias("shown"),
            (F.col("rows") - F.least(F.col("rows"), F.lit(budget))).alias("more"), "sample"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """First n rows in a stable order with pos 1..n (ordered limit: per-partition top n, then merged)."""
    from pyspark.sql import Window
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *[q(c) for c in df.columns])


def latest_versions(df: DataFrame, key: str, version: str, smallest: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the row with the greatest version column, and versions = distinct rows of that key.

    Columns in `smallest` take the smallest value of all the key's rows instead. Rows are moved once, to their key.
    """
    distinct = df.repartition(q(key)).dropDuplicates()
    row = F.max_by(F.struct(*[q(c) for c in df.columns]), q(version))
    agg = distinct.groupBy(q(key).alias("_k")).agg(row.alias("_r"), F.count(F.lit(1)).alias("versions"),
                                                     *[F.min(q(c)).alias(f"_min_{c}") for c in smallest])
    return agg.select(*[(q(f"_min_{c}") if c in smallest else F.col(f"_r.`{c}`")).alias(c) for c in df.columns], "versions")


def merge_latest(spark: SparkSession, target: str, incoming: DataFrame, key: str, version: str,
                 smallest: tuple[str, ...] = ()) -> DataFrame:
    """Upsert incoming rows into a versioned Parquet table keyed by `key`, keeping the latest `version`.

    The table lives in numbered folders below target; a merge reads the current version, unions the
    incoming rows, keeps the latest row per key (an older row never replaces a newer one; equal rows
    collapse, so replaying the same input changes nothing) and writes the next version. Returns the
    latest_versions of the incoming rows alone, which are stored before they are merged.
    """
    latest = write_and_read(latest_versions(incoming, key, version, smallest), f"{output_dir(spark, 'merged_rows')}/incoming")
    current = _current_version(spark, target)
    merged = latest.drop("versions")
    if current is not None:
        existing = spark.read.parquet(current).select(*[q(c) for c in incoming.columns])
        merged = latest_versions(existing.unionByName(merged), key, version, smallest).drop("versions")
    merged.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/version={_version_number(current) + 1:06d}")
    return latest


def _version_number(path: str | None) -> int:
    if path is None:
        return 0
    return int(path.rstrip("/").rsplit("=", 1)[1])


def _current_version(spark: SparkSession, target: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    if not done:
        return None
    return f"{target.rstrip('/')}/{sorted(done)[-1]}"


def read_latest(spark: SparkSession, target: str) -> DataFrame | None:
    path = _current_version(spark, target)
    return spark.read.parquet(path) if path else None


def write_next(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame as the next version of the table below target, which it may be derived from, and read it back."""
    path = f"{target.rstrip('/')}/version={_version_number(_current_version(spark, target)) + 1:06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def column_records(df_raw: DataFrame, storage: DataFrame, nulls: DataFrame) -> DataFrame:
    """Column catalogue rows: name, 1-based position, storage type and missing values."""
    pos = df_raw.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(df_raw.columns)],
                                              "column_name string, position int")
    return (pos.join(storage.select("column_name", "datatype"), "column_name")
            .join(nulls.select("column_name", F.col("nulls").alias("missing_values")), "column_name")
            .select("column_name", "position", "datatype", "missing_values"))

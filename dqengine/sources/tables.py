"""Reading tables: Parquet datasets by name, optionally with the load-time null normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dqengine.functions.nulls import normalize_nulls


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` below base_dir as it is."""
    return spark.read.parquet(table_path(base_dir, name))


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table as an uploaded file is loaded: string cells trimmed and null tokens turned into NULL."""
    return normalize_nulls(read_table(spark, base_dir, name))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to path and read it back with its schema (an empty result reads back empty).

    Reading the written files cuts the lineage: later steps and statistics start from stored rows.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""From raw documents to token files for training.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is stored and read again as the next
stage's docs: toxic documents go, one document of each group of near copies stays, documents with benchmark
passages go, sources are mixed to their target weights, and the mix is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.llm.decontamination import drop_contaminated
from dqengine.llm.mixing import mix, variety
from dqengine.llm.near_duplicates import drop_near_duplicates
from dqengine.llm.queries import END_ID, TOXIC_CATEGORIES, tokenizer_definition, toxic_labels
from dqengine.llm.token_files import read_token_files, write_token_files
from dqengine.llm.toxicity import drop_toxic
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir
from dqengine.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, toxic_labels(spark.read.parquet(table_path(sf_dir, "labels"))), TOXIC_CATEGORIES)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix(docs, worth=variety(F.col("text")))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place, number of ids and checksum, read back from the token files."""
    return read_token_files(write_token_files(docs, tokenizer_definition(), output_dir(spark, "corpus"), END_ID))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    path = output_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{path}/{i}")
    return docs

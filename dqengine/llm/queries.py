"""The corpus operators applied to whole tables: documents, benchmark and labels below a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqengine.llm.decontamination import benchmark_passages
from dqengine.llm.language_model import score_documents
from dqengine.llm.lattice import piece_scores
from dqengine.llm.lexical_search import search
from dqengine.llm.mixing import counted, n_words, variety
from dqengine.llm.near_duplicates import near_duplicates
from dqengine.llm.personal_data import KINDS
from dqengine.llm.personal_data import personal_data as find_personal_data
from dqengine.llm.quality import quality
from dqengine.llm.sharding import shuffle_into_shards
from dqengine.llm.token_counts import token_counts
from dqengine.llm.token_files import read_token_files, write_token_files
from dqengine.llm.toxicity import toxicity
from dqengine.session import output_dir
from dqengine.sources.tables import table_path

END_ID = 2
TOXIC_CATEGORIES = ["junk", "toxic"]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition() -> str:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def toxic_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, junk, toxic): unreadable text is a category of its own, judged before abuse."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and which items they come from."""
    found = benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")


def subword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words and subword tokens under a public vocabulary."""
    return token_counts(_table(spark, base_dir, "documents"), piece_scores(tokenizer_file("piece_bpe_32k.model")))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as token files, and each document's place, length and checksum read back from them."""
    path = output_dir(spark, "token_files")
    return read_token_files(write_token_files(_table(spark, base_dir, "documents"), tokenizer_definition(), path, END_ID))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of each fixed format, a digest of their positions, and all spans as kind:start:end."""
    found = find_personal_data(_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(text(F.col("known")), 256).alias("base_sha256"),
                        text(F.array_sort(F.concat("known", "further"))).alias("spans"))


def graded_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: expected grade and whether it is likely readable. Grades: 0 junk, 1 readable but abusive, 2 good."""
    grade = F.col("quality") * (2 - F.col("toxic"))
    ratings = _table(spark, base_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality(_table(spark, base_dir, "documents"), ratings, keep_from=1)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes from it.

    Within a source, texts with more different words enter more often.
    """
    mixed = counted(_table(spark, base_dir, "documents"), worth=variety(F.col("text")))
    size = n_words(F.col("row.text"))
    return mixed.select("row.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "row.source")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of near copies, and whether it is the one to keep."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its log10 probability under a model that learns from six sevenths of the documents."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    scored = score_documents(_table(spark, base_dir, "documents"), piece_scores(tokenizer_file("piece_bpe_32k.model")), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the probability of each category, and whether it is toxic."""
    return toxicity(_table(spark, base_dir, "documents"), toxic_labels(_table(spark, base_dir, "labels")), TOXIC_CATEGORIES)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    return search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def shards(spark: SparkSession, base_dir: str, count: int = 8) -> DataFrame:
    """Per document: its size with a line end, the checksum of its text, and its place in evenly filled shards."""
    text = F.coalesce("text", F.lit(""))
    slim = _table(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(slim, ["doc_id", "text_crc32"], count)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

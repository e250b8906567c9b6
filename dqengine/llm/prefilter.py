"""Small filters ahead of joins, so that rows without a partner are not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.plans.common import write_and_read

BITS = 1 << 24


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def _marked(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, Column]:
    """rows with the part of the bitmap that a key's bit is in, and whether the bit is set.

    The wanted keys (the only column of `wanted`) set bits in a bitmap of fixed size (2 MB), which every task gets.
    """
    bits = (wanted.select(_place(F.col(f"`{wanted.columns[0]}`")).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(_place(key)) == F.col("_part"), "left")
    return found, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in the wanted table's column of the same name, and a few others by chance.

    With very many wanted keys more rows pass, never fewer, so a join must follow. Rows with a null key go.
    """
    found, is_set = _marked(rows.where(F.col(key).isNotNull()), F.col(key), wanted.select(key))
    return found.where(is_set).select(*rows.columns)


def text_key(text: Column) -> Column:
    """A digest that stands for a text wherever rows are told apart by their text; null for null."""
    return F.md5(text.cast("binary"))


def without(rows: DataFrame, key: Column, gone: DataFrame, path: str) -> DataFrame:
    """The rows whose key (null is none) is not in the only column of `gone`, columns unchanged.

    Whole rows stay where they are: only the keys that may be among those gone are looked up, and rows are moved
    only for the few that turn out not to be. The result of the lookup is stored below `path`.
    """
    named = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), key.alias("key"))
    found, is_set = _marked(named, F.col("key"), gone)
    is_set = is_set & F.col("key").isNotNull()
    gone = gone.toDF("key")
    spared = write_and_read(found.where(is_set).select("key").distinct().join(gone, "key", "left_anti"), path)
    back = likely_in(named, "key", spared).join(spared, "key", "left_semi")
    return found.where(~is_set).select("row").unionByName(back.select("row")).select("row.*")

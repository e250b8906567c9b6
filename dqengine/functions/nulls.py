"""Null tokens and the load-time string normalisation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cell texts that mean "no value" once trimmed (union of the load-time, reference-file and text-cleaning lists).
NULL_TOKENS = ("", "nan", "NaN", "NAN", "None", "none", "null", "NULL", "Null", "N/A", "n/a", "NA", "na", "<NA>")

_EDGE_WS = " \t\r\n"
_LONGEST_TOKEN = max(map(len, NULL_TOKENS))


def _trimmed(col: Column) -> Column:
    return F.ltrim(F.trim(col, F.lit(_EDGE_WS)), F.lit("'"))


def _without_tokens(col: Column) -> Column:
    """NULL for null tokens; longer texts are not looked up."""
    return F.when((F.octet_length(col) <= _LONGEST_TOKEN) & col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def normalize_text(c: Column | str) -> Column:
    """Trim space/tab/CR/LF at both ends, drop leading apostrophes, map null tokens to NULL."""
    return _without_tokens(_trimmed(F.col(c) if isinstance(c, str) else c))


def trim_nulls(c: Column | str) -> Column:
    """Trim white space at both ends and map null tokens to NULL (no apostrophe handling)."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.trim(col, F.lit(_EDGE_WS))
    return F.when(cleaned.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(cleaned)


def normalize_nulls(df: DataFrame, as_given: Collection[str] = ()) -> DataFrame:
    """Apply normalize_text to every string column; others and those as_given pass unchanged.

    Trimming and the test for null tokens are separate projections, so that each text is trimmed only once.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)} - set(as_given)
    for step in (_trimmed, _without_tokens):
        df = df.select(*[step(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])
    return df

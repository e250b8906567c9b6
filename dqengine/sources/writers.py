"""Text renderings of rows for file conversion: CSV, tab-separated text, JSON records and XML.

Rows are arrays of cell texts aligned with a header; every rendering is a Column expression, so all
files and targets are rendered in one pass and written with one partitioned text write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters not allowed in XML 1.0 documents.
XML_ILLEGAL = "[^\\x{09}\\x{0A}\\x{0D}\\x{20}-\\x{D7FF}\\x{E000}-\\x{FFFD}\\x{10000}-\\x{10FFFF}]"


def quote_field(v: Column, sep: str) -> Column:
    """Minimal quoting: quote a field holding the separator, a quote or a line break; double inner quotes."""
    needs = v.contains(sep) | v.contains('"') | v.contains("\n") | v.contains("\r")
    return F.when(v.isNull(), F.lit("")).when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def delimited_line(values: Column, sep: str) -> Column:
    return F.array_join(F.transform(values, lambda v: quote_field(v, sep)), sep, "")


def json_line(header: Column, values: Column) -> Column:
    """One JSON object per row, keys in header order, NULL cells as null, non-ASCII kept."""
    return json_object(header, F.transform(values, json_text))


def json_object(names: Column, parts: Column) -> Column:
    """One JSON object from names and members that are JSON text already; null ones become null."""
    cells = F.transform(F.arrays_zip(names.alias("h"), parts.alias("v")), lambda z: F.concat(
        json_text(z["h"]), F.lit(":"), F.coalesce(z["v"], F.lit("null"))))
    return F.concat(F.lit("{"), F.array_join(cells, ","), F.lit("}"))


def json_text(v: Column) -> Column:
    """A value as JSON text: strings quoted, numbers plain; null for null."""
    wrapped = F.to_json(F.array(v))
    return F.when(v.isNotNull(), F.substring(wrapped, F.lit(2), F.length(wrapped) - 2))


def xml_tag(name: Column) -> Column:
    """Tag name: characters outside [A-Za-z0-9_-] become '_'; a leading digit gets the prefix 'col_'."""
    t = F.regexp_replace(name, "[^A-Za-z0-9_-]", "_")
    return F.when(t.rlike("^[0-9]"), F.concat(F.lit("col_"), t)).otherwise(t)


def xml_escape(v: Column) -> Column:
    v = F.regexp_replace(v, XML_ILLEGAL, "")
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        v = F.replace(v, F.lit(a), F.lit(b))
    return v


def xml_row(header: Column, values: Column) -> Column:
    cells = F.transform(F.arrays_zip(header.alias("h"), values.alias("v")), lambda z: F.concat(
        F.lit("<"), xml_tag(z["h"]), F.lit(">"), F.coalesce(xml_escape(z["v"]), F.lit("")), F.lit("</"), xml_tag(z["h"]), F.lit(">")))
    return F.concat(F.lit("<row>"), F.array_join(cells, ""), F.lit("</row>"))

"""Uploaded JSON and XML documents read as records in long form (doc_id, rec_no, field, value).

Documents are independent, so Spark spreads them over the cluster; each is parsed by the standard library. Spark's
own JSON reader spells numbers anew and accepts text after a document, which these records must not.
"""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_SCHEMA = "doc_id bigint, rec_no bigint, field string, value string"
_MOST_CELLS = 100_000


class _Spelled(str):
    """A number as it is written in the document."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def _compact(value: object) -> str:
    """JSON text without spaces; numbers keep their spelling and keys their order."""
    if isinstance(value, _Spelled):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _flat(record: dict[str, object], before: str = "") -> dict[str, object]:
    """Members of nested objects under dotted names; an empty object stays a value."""
    out = {}
    for name, value in record.items():
        out |= _flat(value, f"{before}{name}.") if isinstance(value, dict) and value else {before + name: value}
    return out


def json_document_records(body: str, flatten: bool = False) -> list[tuple[int, dict[str, str | None]]]:
    """(rec_no, fields) of a document's records. Raises ValueError or RecursionError if it cannot be read as JSON."""
    document = json.loads(body, parse_int=_Spelled, parse_float=_Spelled, parse_constant=_refuse)
    if isinstance(document, dict):
        lists = [v for v in document.values() if isinstance(v, list)]
        rows = document.get("rows")
        document = rows if isinstance(rows, list) else lists[0] if lists else []
    records = []
    for rec_no, record in enumerate(document if isinstance(document, list) else []):
        if isinstance(record, list):
            record = {f"col_{i}": v for i, v in enumerate(record)}
        if isinstance(record, dict):
            fields = _flat(record) if flatten else record
            records.append((rec_no, {k: v if v is None or type(v) is str else _compact(v) for k, v in fields.items()}))
    return records


def json_records(docs: DataFrame, flatten: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records in long form, invalid documents) for JSON documents (doc_id, body).

    Every record has every field of its document, null where it lacks the key. With flatten, members of nested
    objects become fields of their own with dotted names. Lists, and otherwise objects, are compact JSON text.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for doc_id, body in zip(pdf["doc_id"], pdf["body"], strict=True):
                try:
                    records = json_document_records(body, flatten)
                except (ValueError, RecursionError, TypeError):
                    yield pd.DataFrame({"doc_id": [doc_id], "rec_no": [None], "field": [None], "value": [None], "ok": [False]})
                    continue
                fields = list(dict.fromkeys(k for _, record in records for k in record))
                step = max(1, _MOST_CELLS // max(1, len(fields)))
                for first in range(0, len(records) if fields else 0, step):
                    part = [(doc_id, rec_no, k, record.get(k), True) for rec_no, record in records[first:first + step] for k in fields]
                    yield pd.DataFrame(part, columns=["doc_id", "rec_no", "field", "value", "ok"])

    parsed = docs.select("doc_id", "body").mapInPandas(read, LONG_SCHEMA + ", ok boolean")
    return parsed.where("ok").drop("ok"), parsed.where(~F.col("ok")).select("doc_id")


def _text(el) -> str | None:
    t = (el.text or "").strip()
    return t if t else None


def xml_document_records(doc_id: int, body: str) -> tuple[list[tuple], bool]:
    """Records of one XML document in long form, and whether it parsed."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return [], False
    kids = list(root)
    container = kids[0] if len(kids) == 1 and len(list(kids[0])) > 0 else root
    records = []
    for rec_no, rec in enumerate(container):
        fields: dict[str, str | None] = dict(rec.attrib)
        for child in rec:
            grand = list(child)
            if not grand:
                fields[child.tag] = _text(child)
            else:
                obj: dict[str, object] = {}
                for g in grand:
                    v = _text(g)
                    if g.tag in obj:
                        prev = obj[g.tag]
                        obj[g.tag] = (prev if isinstance(prev, list) else [prev]) + [v]
                    else:
                        obj[g.tag] = v
                fields[child.tag] = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
        records.append((rec_no, fields))
    names: list[str] = []
    for _, f in records:
        for k in f:
            if k not in names:
                names.append(k)
    rows = [(doc_id, rec_no, k, f.get(k)) for rec_no, f in records for k in names]
    return rows, True


def _xml_batches(batches):
    for pdf in batches:
        out = []
        for doc_id, body in zip(pdf["doc_id"], pdf["body"]):
            rows, ok = xml_document_records(int(doc_id), body)
            if ok:
                out.extend((d, r, f, v, True) for d, r, f, v in rows)
            else:
                out.append((int(doc_id), None, None, None, False))
        yield pd.DataFrame(out, columns=["doc_id", "rec_no", "field", "value", "ok"])


def xml_records(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records in long form, malformed documents) for XML documents (doc_id, body)."""
    parsed = docs.select("doc_id", "body").mapInPandas(_xml_batches, LONG_SCHEMA + ", ok boolean")
    return parsed.where("ok").drop("ok"), parsed.where(~F.col("ok")).select("doc_id")

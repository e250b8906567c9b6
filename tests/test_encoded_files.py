"""Raw files in several encodings with records that span lines, against a plain character-by-character reader."""

from __future__ import annotations

import random

import pytest

from dqengine.plans.ingest import ingest_encoded_files
from dqengine.sources import encoded

NULLS = {"", "nan", "NaN", "NAN", "None", "none", "null", "NULL", "Null", "N/A", "n/a", "NA", "na", "<NA>"}


def plain_records(text: str, delimiter: str) -> list[list[str]]:
    """Fields of every record, read one character after another."""
    records, at = [], 0
    while at < len(text):
        fields = []
        while True:
            end = None
            if text[at:at + 1] == '"':
                close = at + 1
                while close < len(text) and (text[close] != '"' or text[close:close + 2] == '""'):
                    close += 2 if text[close] == '"' else 1
                after = text[close + 1:close + 3]
                if close < len(text) and (after == "" or after[0] in (delimiter, "\n") or after == "\r\n"):
                    fields.append(text[at + 1:close].replace('""', '"'))
                    end = close + 1
            if end is None:
                end = at
                while end < len(text) and text[end] not in (delimiter, "\n") and text[end:end + 2] != "\r\n":
                    end += 1
                fields.append(text[at:end])
            at = end + 1
            if text[end:end + 1] != delimiter:
                at += text[end:end + 2] == "\r\n"
                break
        records.append(fields)
    return records


def expected_rows(raw_id, text, encoding):
    delimiter = max(";,\t", key=text.split("\n")[0].count)
    header, *records = plain_records(text, delimiter)
    rows = []
    for number, fields in enumerate(records, start=2):
        if any(f.strip(" ") for f in fields) and len(fields) <= len(header):
            cells = [f.strip(" \t\r\n").lstrip("'") for f in fields]
            cells = [None if c in NULLS else c for c in cells] + [None] * (len(header) - len(fields))
            rows.append((raw_id, number, encoding, [h.lower() for h in header], cells))
    return rows


@pytest.mark.parametrize("chunk", [1, 40, 1 << 20])
def test_records_equal_a_plain_reader(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(encoded, "CHUNK_CHARS", chunk)
    rng = random.Random(chunk)
    # Made-up files, full of quotes and line breaks in awkward places.
    parts = ['"', '"', '""', ";", ";", "\n", "\r\n", "a", "bé", " ", "x y", "\r", "NaN", "'q"]
    files, expected = [], []
    for raw_id in range(120):
        text = "a;b;c\n" + "".join(rng.choices(parts, k=rng.randint(0, 60)))
        encoding, codec = rng.choice([("utf-8", "utf-8"), ("utf-8", "utf-8-sig"), ("utf-16", "utf-16"), ("latin-1", "latin-1")])
        if encoding == "latin-1" and "é" not in text:
            encoding = "utf-8"
        files.append((raw_id, "f.csv", bytearray(text.encode(codec))))
        expected += expected_rows(raw_id, text, encoding)
    files += [(900, "f.csv", bytearray(b"\xff\xfea")), (901, "f.csv", bytearray(b"")), (902, "f.csv", None)]
    spark.createDataFrame(files, "raw_id long, file_name string, content binary").write.parquet(f"{tmp_path}/raw_files.parquet")
    found = [(r.raw_id, r.record_no, r.encoding, r.header, r.cells) for r in ingest_encoded_files(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_encodings_are_told_apart():
    assert encoded.decode("﻿é".encode()) == ("utf-8", "é")
    assert encoded.decode("é".encode("utf-16-be")) == ("latin-1", "\x00é")
    assert encoded.decode(b"\xfe\xff\x00e") == ("utf-16", "e")
    assert encoded.decode(b"\x80 \xe9") == ("cp1252", "€ é")
    assert encoded.decode(b"\x81 \xe9") == ("latin-1", "\x81 é")
    assert encoded.decode(b"\xff\xfea") == ("utf-16", None)

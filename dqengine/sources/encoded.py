"""Uploaded delimited files as raw bytes in any usual encoding, read into records that may span lines.

A quoted field may hold line breaks, so whether a line begins a record depends on the quotes before it. A file's
text is cut into chunks of whole lines, which are read in parallel. Each chunk first says what it does to a reader
that arrives outside or inside a quoted field; put together in order, these answers tell where every chunk starts.
Then each chunk yields its records, and those that cross chunks are joined.

A quote opens a field only if it stands at the field's start and its closing quote, the next one that is not doubled,
is followed by a delimiter or the end of a record. So a chunk also says how its first closing quote is followed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqengine.session import output_dir
from dqengine.sources.delimited import DELIMITERS
from dqengine.sources.tables import write_and_read

CHUNK_CHARS = 1 << 20

_CHUNK = "raw_id long, encoding string, delimiter string, chunk long, text string"
_QUOTES = re.compile('"+')
_QUOTED = re.compile('"[^"]*+(?:""[^"]*+)*+"')
_REPLY = "struct<inside:boolean,records:long>"


def decode(content: bytes) -> tuple[str, str | None]:
    """(encoding, text) of a file; text is null if its bytes are malformed. A byte-order mark is no text."""
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        try:
            return "utf-16", content.decode("utf-16")
        except UnicodeDecodeError:
            return "utf-16", None
    try:
        return "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        pass
    if re.search(rb"[\x80-\x9f]", content):
        try:
            return "cp1252", content.decode("cp1252")
        except UnicodeDecodeError:
            pass
    return "latin-1", content.decode("latin-1")


def _delimiter(text: str) -> str:
    first = text.split("\n", 1)[0]
    return max(DELIMITERS, key=first.count)  # the earlier one on equal counts


def _chunks(text: str) -> Iterator[str]:
    """The text in pieces of whole lines; a line longer than a chunk stands alone."""
    at = 0
    while at < len(text):
        cut = text.find("\n", at + CHUNK_CHARS - 1)
        end = len(text) if cut < 0 else cut + 1
        yield text[at:end]
        at = end


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for raw_id, content in zip(pdf["raw_id"], pdf["content"], strict=True):
            encoding, text = decode(bytes(content))
            parts = [None] if text is None else list(_chunks(text))
            if parts:
                yield pd.DataFrame({"raw_id": raw_id, "encoding": encoding, "delimiter": _delimiter(text or ""), "chunk": range(len(parts)), "text": parts})


def _lines(text: str) -> list[str]:
    """Lines with their line feeds."""
    *lines, last = text.split("\n")
    return [line + "\n" for line in lines] + [last] * bool(last)


def _ends_field(line: str, at: int, delimiter: str) -> bool:
    """Whether a field can end here: a delimiter, the end of a line or the end of the file follows."""
    return line[at:at + 1] in ("", "\n", delimiter) or line[at:at + 2] == "\r\n"


def _closing(line: str, start: int, delimiter: str) -> tuple[int, bool] | None:
    """The end of the first quote from `start` that is not doubled, and whether a field can end there."""
    for run in _QUOTES.finditer(line, start):
        if (run.end() - run.start()) % 2:
            return run.end(), _ends_field(line, run.end(), delimiter)
    return None


def line_states(lines: list[str], delimiter: str, inside: bool, closes: bool) -> tuple[list[bool], bool]:
    """Whether each line begins a record, and whether the last one leaves a quoted field open.

    inside says that the first line continues a quoted field, closes that the first closing quote after these
    lines can end a field.
    """
    later = [closes] * len(lines)
    for i in range(len(lines) - 1, 0, -1):
        found = _closing(lines[i], 0, delimiter) if '"' in lines[i] else None
        later[i - 1] = found[1] if found else later[i]
    begins = []
    for line, closes_later in zip(lines, later, strict=True):
        begins.append(not inside)
        if '"' not in line:
            continue
        at = 0
        if inside:
            found = _closing(line, 0, delimiter)
            if not found:
                continue
            inside, at = False, line.find(delimiter, found[0]) + 1 or len(line)
        while at < len(line):
            if line[at] == '"':
                quoted = _QUOTED.match(line, at)
                if quoted and _ends_field(line, quoted.end(), delimiter):
                    at = quoted.end()
                elif not quoted and closes_later:
                    inside = True
                    break
            at = line.find(delimiter, at) + 1 or len(line)
    return begins, inside


def _first_closing(lines: list[str], delimiter: str) -> bool | None:
    for line in lines:
        if '"' in line and (found := _closing(line, 0, delimiter)):
            return found[1]
    return None


def _replies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each chunk does to a reader: reply number 2 * inside + closes gives the state after it and its records."""
    for pdf in batches:
        rows = []
        for row in pdf.itertuples():
            lines = _lines(row.text)
            states = [line_states(lines, row.delimiter, inside, closes) for inside in (False, True) for closes in (False, True)]
            rows.append((row.raw_id, row.chunk, _first_closing(lines, row.delimiter), [{"inside": end, "records": sum(begins)} for begins, end in states]))
        yield pd.DataFrame(rows, columns=["raw_id", "chunk", "closing", "replies"])


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of each chunk; `open` marks those that begin before it or go on after it."""
    for pdf in batches:
        for row in pdf.itertuples():
            lines = _lines(row.text)
            begins, goes_on = line_states(lines, row.delimiter, row.inside, row.closes)
            first = [i for i, b in enumerate(begins) if b or i == 0]
            texts = ["".join(lines[a:b]) for a, b in zip(first, [*first[1:], len(lines)], strict=True)]
            number = range(row.before + begins[0], row.before + begins[0] + len(first))
            part = pd.DataFrame({"raw_id": row.raw_id, "encoding": row.encoding, "record_no": number, "chunk": row.chunk, "text": texts, "open": False})
            if row.inside:
                part.loc[0, "open"] = True
            if goes_on:
                part.loc[len(part) - 1, "open"] = True
            yield part


def file_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of raw files (raw_id, content).

    records has raw_id, encoding, record_no from 1 and text, the record as written without its line end.
    malformed lists raw_id and encoding of files that cannot be decoded; they have no records.
    """
    path = output_dir(files.sparkSession, "encoded_files")
    chunks = write_and_read(files.select("raw_id", "content").where("content is not null").mapInPandas(_decoded, _CHUNK), f"{path}/chunks")
    read = chunks.where("text is not null")
    replies = write_and_read(read.mapInPandas(_replies, f"raw_id long, chunk long, closing boolean, replies array<{_REPLY}>"), f"{path}/replies")
    after = Window.partitionBy("raw_id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    known = replies.withColumn("closes", F.coalesce(F.first("closing", ignorenulls=True).over(after), F.lit(False)))
    # One small row per chunk: the state before each chunk follows from the replies of those before it.
    ordered = known.groupBy("raw_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "closes", "replies"))).alias("chunks"))
    start = F.struct(F.lit(False).alias("inside"), F.lit(0).cast("long").alias("before"),
                     F.array().cast("array<struct<chunk:long,closes:boolean,inside:boolean,before:long>>").alias("starts"))

    def follow(state, chunk):
        reply = chunk["replies"][2 * state["inside"].cast("int") + chunk["closes"].cast("int")]
        begun = F.struct(chunk["chunk"].alias("chunk"), chunk["closes"].alias("closes"), state["inside"].alias("inside"), state["before"].alias("before"))
        return F.struct(reply["inside"].alias("inside"), (state["before"] + reply["records"]).alias("before"), F.concat(state["starts"], F.array(begun)).alias("starts"))

    starts = ordered.select("raw_id", F.inline(F.aggregate("chunks", start, follow, lambda state: state["starts"])))
    pieces = write_and_read(read.join(write_and_read(starts, f"{path}/starts"), ["raw_id", "chunk"]).mapInPandas(
        _pieces, "raw_id long, encoding string, record_no long, chunk long, text string, open boolean"), f"{path}/pieces")
    joined = (pieces.where("open").groupBy("raw_id", "encoding", "record_no").agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
              .select("raw_id", "encoding", "record_no", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text")))
    whole = pieces.where("not open").select("raw_id", "encoding", "record_no", "text").unionByName(joined)
    return (whole.withColumn("text", F.regexp_replace("text", r"\r?\n\z", "")),
            chunks.where("text is null").select("raw_id", "encoding"))

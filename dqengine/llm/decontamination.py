"""Benchmark decontamination: find passages of test questions and answers inside documents.

Words are runs of digits, letters a-z (A-Z are lower-cased) and all characters beyond ASCII. Ten consecutive
words of a benchmark item form a window; an item with fewer words is one window. All windows stand in one
Aho-Corasick automaton, so each document is scanned once whatever the number of windows, and hits are mapped
back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.llm.prefilter import text_key, without
from dqengine.llm.shingles import text_parts
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

WINDOW = 10
BLOCK_CHARS = 400_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RESULT = "n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, item_ids array<string>"
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def windows(items: list[tuple[str | None, str | None]]) -> dict[str, list[str | None]]:
    """Each window, written as one byte per character with a space around every word, and its item ids."""
    found = defaultdict(set)
    for item_id, text in items:
        of = words(text)
        for i in range(max(1, len(of) - WINDOW + 1) if of else 0):
            found[(b" " + b" ".join(of[i:i + WINDOW]) + b" ").decode("latin-1")].add(item_id)
    return {window: list(ids) for window, ids in found.items()}


def scan(texts: list[str | None], automaton: ahocorasick.Automaton) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
    """(number of words, merged runs of hit words, ids of the items found) for each text."""
    for text in texts:
        of = words(text)
        runs, ids = [], set()
        line = (b" " + b" ".join(of) + b" ").decode("latin-1")
        at = last = 0
        for end, (length, item_ids) in automaton.iter(line) if of else ():
            ids.update(item_ids)
            at += line.count(" ", last, end)
            last = end
            first = at - length
            if runs and first <= runs[-1][1]:
                runs[-1] = (min(first, runs[-1][0]), at)
            else:
                runs.append((first, at))
            while len(runs) > 1 and runs[-1][0] <= runs[-2][1]:
                b = runs.pop()
                runs[-1] = (min(runs[-1][0], b[0]), b[1])
        yield len(of), runs, ids


def _offsets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """(first word, last word exclusive, start, end) with character offsets of the original text."""
    if not runs:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [(a, b, at[a][0], at[b - 1][1]) for a, b in runs]


def _merged(runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    out = []
    for run in sorted(runs):
        if out and run[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], run[1]), out[-1][2], max(out[-1][3], run[3]))
        else:
            out.append(run)
    return out


def _finder(items: list[tuple[str | None, str | None]], keep_text: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for window, ids in windows(items).items():
            automaton.add_word(window, (window.count(" ") - 1, ids))
        if len(automaton):
            automaton.make_automaton()
        for part in text_parts(batches):
            texts = part["text"].to_pylist()
            found = scan(texts, automaton) if len(automaton) else ((len(words(t)), [], set()) for t in texts)
            rows = [(n, _offsets(text, runs), {i for i in ids if i is not None})
                    for text, (n, runs, ids) in zip(texts, found, strict=True)]
            if "spans" in part.schema.names:
                rows = [(n, _merged(spans + [tuple(s.values()) for s in before]), ids.union(known))
                        for (n, spans, ids), before, known in zip(rows, part["spans"].to_pylist(), part["item_ids"].to_pylist(), strict=True)]
            spans = [[dict(zip(("first", "last", "start", "end"), s, strict=True)) for s in r[1]] for r in rows]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], **({"text": part["text"]} if keep_text else {}), "n_words": pa.array([r[0] for r in rows], pa.int64()),
                "spans": pa.array(spans, _SPANS), "item_ids": pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string()))})
    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, item_ids) for each row of docs (doc_id, text), found from benchmark (item_id, text).

    spans are the runs of words that lie in a window: word numbers first and last (exclusive) and character
    offsets start and end (exclusive). item_ids are the items with such a window, as sorted strings. Null and
    empty texts have no words and no hits; so do empty benchmarks. An item without an id still marks words.
    Other columns are ignored.

    The benchmark is sent to the tasks in blocks of about BLOCK_CHARS characters, which bounds an automaton's
    memory. Usual benchmarks fit in one block. For each further one the documents pass another scan, which
    adds to what the earlier ones found.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = max(1, -(-size // BLOCK_CHARS))
    found = docs.select("doc_id", "text")
    kept = found.schema["doc_id"].dataType.simpleString()
    path = output_dir(docs.sparkSession, "benchmark_passages")
    for k in range(count):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()]
        more = k + 1 < count
        found = found.mapInArrow(_finder(block, more), f"doc_id {kept}, {'text string, ' if more else ''}{RESULT}")
        if more:
            found = write_and_read(found, f"{path}/block{k}")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs whose text has no benchmark passage, columns unchanged. Rows are judged by text, whatever their doc_id."""
    path = output_dir(docs.sparkSession, "contaminated")
    by_text = docs.select(text_key(F.col("text")).alias("doc_id"), "text")
    hit = benchmark_passages(by_text, benchmark).where(F.size("spans") > 0).select("doc_id").distinct()
    return without(docs, text_key(F.col("text")), write_and_read(hit, f"{path}/texts"), f"{path}/spared")

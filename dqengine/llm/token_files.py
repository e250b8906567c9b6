"""Token ids of a corpus as flat binary files.

A corpus is a folder of parts. Each part has three flat little-endian files: `.ids` with the token ids of
its documents one after another (unsigned, 16 bits where the vocabulary allows it, else 32), `.offsets` with
the 64-bit position of each document in them, and one more for their end, and `.docs` with the 64-bit
document ids. A table of parts in the same folder names the files. Documents stand in ascending order of
doc_id over all parts, and prefix sums over the table of parts turn positions in a part into positions in
the corpus. Training jobs memory-map the files and slice them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dqengine.plans.common import write_and_read

NO_ID = np.iinfo(np.int64).min
_CACHED_PIECES = 1_000_000
_GAP = re.compile(r"(?<=\S)(?=[ \n]\S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[ \n]?[!-~{_LETTERS}]+")
_PLAIN_TOKENS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[!-/:-@\[-`{{-~]+|\n")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Whole texts to token ids, exactly as the tokenizer encodes them, remembering pieces it has seen.

    A byte-level tokenizer that splits words before merging never joins what stands on both sides of a single
    space or line break between other characters, so the pieces between these are encoded once each. Pieces
    of ASCII and Latin-1 letters go to the merge model without the tokenizer's own, slower splitting. Other
    tokenizers get whole texts, and so does every tokenizer if a text names one of its added tokens.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") \
            and not parts.get("normalizer")
        added = [re.escape(t["content"]) for t in parts.get("added_tokens") or []]
        self.names_added = re.compile("|".join(added)).search if added else lambda text: None
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.known: dict[str, bytes] = {}  # by piece, without the space before it

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not _PLAIN.fullmatch(piece):
            return self._whole(piece)
        spelled = [t if t.isascii() and t.isalnum() else t.encode().decode("latin-1").translate(self.letters)
                   for t in _PLAIN_TOKENS.findall(piece)]
        return np.array([t.id for s in spelled for t in self.model.tokenize(s)], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_piece or self.names_added(text):
            return self._whole(text)
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        first, *pieces = text.replace("\n", " \n").split(" ")
        new = {p for p in pieces if p not in self.known}
        if any(p.strip() != p.removeprefix("\n") or p in ("", "\n") for p in (first, *new)):
            first, *pieces = _GAP.split(text)
            pieces = [p.removeprefix(" ") for p in pieces]
            new = {p for p in pieces if p not in self.known}
        for p in new:
            self.known[p] = self._piece(p if p[0] == "\n" else " " + p)
        return b"".join([self._piece(first), *map(self.known.__getitem__, pieces)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that what it remembers serves later tasks too."""
    return Encoder(definition)


def _file(url: str) -> tuple[fs.FileSystem | None, str]:
    """The path of a file on a mounted disk, or the store it is in and its path there."""
    parsed = urlparse(url)
    if parsed.scheme in ("", "file"):
        return None, unquote(parsed.path)
    return fs.FileSystem.from_uri(url)


def _create(url: str):
    store, path = _file(url)
    if store:
        return store.open_output_stream(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return open(path, "wb")


def open_flat(url: str, dtype: str) -> np.ndarray:
    """The values of a flat file: memory-mapped on a mounted disk, else read from its store."""
    store, path = _file(url)
    if store:
        with store.open_input_file(path) as f:
            return np.frombuffer(f.read(), dtype)
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int) -> DataFrame:
    """Encode docs (doc_id, text) into token files in the new folder `path` and return its table of parts.

    `definition` is the tokenizer's JSON text. `end_id` follows every document. A null text is an empty
    document, rows without doc_id come first and get the id NO_ID, and repeated ids stay next to each other.
    Every attempt of a task writes files of its own names, and the table of parts lists those of the attempt
    that counted, so a lost executor leaves no gap and no repeat.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition)
        part = TaskContext.get().partitionId()
        name = f"{path}/{part:06d}-{uuid.uuid4().hex}"
        end, at, ids = np.array([end_id], encoder.dtype).tobytes(), [0], []
        with _create(f"{name}.ids") as tokens, _create(f"{name}.offsets") as offsets, _create(f"{name}.docs") as names:
            offsets.write(np.array(at, "<u8").tobytes())
            for pdf in batches:
                ends, last = [], at[-1]
                for encoded in map(encoder.encode, pdf["text"].fillna("")):
                    tokens.write(encoded)
                    tokens.write(end)
                    last += (len(encoded) + len(end)) // encoder.dtype.itemsize
                    ends.append(last)
                ids.append(len(ends))
                at.append(last)
                offsets.write(np.array(ends, "<u8").tobytes())
                names.write(pdf["doc_id"].to_numpy("<i8").tobytes())
        yield pd.DataFrame({"part": [part], "file": [name], "dtype": [encoder.dtype.str], "n_docs": [sum(ids)], "n_tokens": [at[-1]]})

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    parts = ordered.mapInPandas(write, "part int, file string, dtype string, n_docs long, n_tokens long")
    return write_and_read(parts, f"{path}/parts")


def read_token_files(parts: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files of a table of parts.

    start counts the ids of all documents before it in the corpus. ids_crc32 is the checksum of the
    document's ids as little-endian unsigned 32-bit integers, its end id included.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                ids, at, docs = (open_flat(f"{row.file}.{kind}", dtype) for kind, dtype in
                                 (("ids", row.dtype), ("offsets", "<u8"), ("docs", "<i8")))
                at = at.astype(np.int64)
                for first in range(0, len(docs), 10_000):
                    cut = at[first:first + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                    doc = pd.Series(docs[first:first + 10_000], dtype="Int64")
                    yield pd.DataFrame({"doc_id": doc.mask(doc == NO_ID), "start": row.base + cut[:-1], "n_tokens": np.diff(cut), "ids_crc32": sums})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part, not per document
    based = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (based.repartitionByRange(max(1, parts.count()), "part")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

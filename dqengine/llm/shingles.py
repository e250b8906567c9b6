"""Word and shingle hashes of whole texts, computed for many texts at once with numpy.

A word is a run of characters other than space and the control characters tab to carriage return, with
A-Z lower-cased. Its 64-bit hash is a polynomial in its UTF-8 bytes; running sums over a buffer give the
hashes of all its words without a loop. A shingle is five consecutive words; a text of one to four words
has one shingle, the whole sequence; a null or blank text has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FOLD = bytes(32 if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256))
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACE = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * _BASE) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, _SEGMENT + 1)
        _POWERS["up"] = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        _POWERS["down"] = np.cumprod(np.full(size, _INVERSE, dtype=np.uint64))
    return _POWERS["up"], _POWERS["down"]


def _segments(data: bytes):
    """(offset, piece) cut at spaces, so that no word is split; a word longer than a segment comes alone."""
    at = 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            if cut < 0:
                cut = data.find(b" ", end)
                cut = len(data) - 1 if cut < 0 else cut
            end = cut + 1
        yield at, data[at:end]
        at = end


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the index of the text each word belongs to."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    firsts = np.cumsum([0] + [len(e) + 1 for e in encoded[:-1]])
    data = (b" ".join(encoded) + b" ").translate(_FOLD)
    hashes, places = [], []
    for at, piece in _segments(data):
        if len(piece) > _SEGMENT:
            word = piece.strip(b" ")
            hashes.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), np.uint64))
            places.append(np.array([at + len(piece) - len(piece.lstrip(b" "))]))
            continue
        chars = np.frombuffer(piece, np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], chars == 32)).view(np.int8)))
        start, end = edge[0::2], edge[1::2]
        up, down = _powers(len(chars))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)])))
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        places.append(start + at)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(firsts, np.concatenate(places), side="right") - 1


def shingle_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of the texts (repeats included), and the index of its text, in text order."""
    words, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    whole = max(0, len(words) - SHINGLE_WORDS + 1)
    value = np.zeros(whole, np.uint64)
    for k in range(SHINGLE_WORDS):
        value += words[k:k + whole] * _PLACE[k]
    inside = owner[:whole] == owner[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + whole]
    value, of = value[inside], owner[:whole][inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        first = np.concatenate(([0], np.cumsum(counts)))[short]
        extra = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            has = counts[short] > k
            extra[has] += words[first[has] + k] * _PLACE[k]
        value, of = np.concatenate((value, extra)), np.concatenate((of, short))
        order = np.argsort(of, kind="stable")
        value, of = value[order], of[order]
    return mix(value), of


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    value, of = shingle_hashes(texts)
    cuts = np.searchsorted(of, np.arange(len(texts) + 1))
    return [np.unique(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def blocks(texts: Sequence[str | None], chars: int = 1 << 20):
    """Index ranges of the texts holding about `chars` characters each (one longer text stands alone)."""
    first = held = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if held and held + n > chars:
            yield first, i
            first, held = i, 0
        held += n
    if first < len(texts):
        yield first, len(texts)


def text_parts(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts with about `size` bytes in their text column (one longer text may end a part).

    A task that works on parts holds few texts as Python strings at a time, however many rows come in a batch.
    """
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(held // size)) + 1).tolist(), len(held)]
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > first:
                yield batch.slice(first, end - first)

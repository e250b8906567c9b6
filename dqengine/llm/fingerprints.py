"""Document fingerprints that compare texts of very different lengths.

A fingerprint holds every shingle hash of the text below a fixed share of the hash range, so it grows with
the text and a passage has the same hashes wherever it stands. Likeness and containment of two texts are
estimated from the hashes both would have kept, and the fingerprint of two texts together is the merge of
theirs. Short texts would keep too few hashes, so at least FEWEST of the smallest are kept as well, up to
all of them. Shingles are runs of SHINGLE characters; a shorter text is one shingle.

A fingerprint is written as a string of eight hex digits for each hash, ascending. That of an empty text is
empty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dqengine.llm.shingles import blocks, mix

SHINGLE = 12
SHARE = 32
FEWEST = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LIMIT = np.uint32((1 << 32) // SHARE)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Of ascending distinct hashes, those below the fixed share and at least FEWEST."""
    return hashes[:max(FEWEST, int(np.searchsorted(hashes, _LIMIT)))]


def sketches(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The ascending hashes kept for each text."""
    out = []
    for first, end in blocks(texts, 1 << 18):
        part = [t or "" for t in texts[first:end]]
        points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letters = mix(points + _BASE)
        value = np.zeros(max(0, len(points) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            value = value * _BASE + letters[k:k + len(value)]
        value = (mix(value) >> np.uint64(32)).astype(np.uint32)
        at = 0
        for text in part:
            n = len(text)
            if n >= SHINGLE:
                own = value[at:at + n - SHINGLE + 1]
                low = own[own < _LIMIT]
                found = np.unique(low)
                out.append(found if len(found) >= FEWEST else _kept(np.unique(own)))
            elif n:
                whole = np.uint64(n)
                for letter in letters[at:at + n]:
                    whole = np.uint64((int(whole) * int(_BASE) + int(letter)) % (1 << 64))
                out.append((mix(np.array([whole])) >> np.uint64(32)).astype(np.uint32))
            else:
                out.append(np.empty(0, np.uint32))
            at += n
    return out


def to_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together, exact except for shingles that span both."""
    return _kept(np.union1d(a, b))


def _reach(sketch: np.ndarray) -> int:
    """The hash up to which the sketch has all hashes of its text."""
    if len(sketch) < FEWEST:
        return 1 << 32
    return max(int(_LIMIT) - 1, int(sketch[-1]))


def _counts(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    reach = min(_reach(a), _reach(b))
    a, b = a[a <= reach], b[b <= reach]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingle sets; 1 for two empty texts."""
    n, m, both = _counts(a, b)
    return both / (n + m - both) if n + m else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    n, _, both = _counts(a, b)
    return both / n if n else 1.0

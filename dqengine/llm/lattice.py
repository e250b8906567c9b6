"""All ways to spell words with the pieces of an existing subword vocabulary.

A word, written with a mark for the space before it, is spelled by pieces in a row; the pieces' log
probabilities weight each spelling. `SpellingLattice` gives a word's marginal probability (the sum over all spellings)
and its best spelling. Characters outside the vocabulary are spelled byte by byte.

Words are visited in sorted order, which walks the trie of the words depth first: scores at the characters a
word shares with the one before it stay on the stack and are computed once for each shared prefix.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from sentencepiece import SentencePieceProcessor

MARK = "▁"
_BYTE = math.log(0.01 / 256)


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces in a sentencepiece file.

    Unigram files hold them. Files of merges hold ranks instead, which become probabilities by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = [(p, s) for p, s in pieces if s > -1e6]
    if sum(math.exp(min(0.0, s)) for _, s in pieces) < 0.9:
        ranked = sorted(pieces, key=lambda piece: -piece[1])
        pieces = [(p, -math.log(rank + 3)) for rank, (p, _) in enumerate(ranked)]
    return normalised(dict(pieces))


def normalised(scores: dict[str, float]) -> dict[str, float]:
    """Scores shifted so that all pieces together have probability 0.99; bytes have the rest."""
    top = max(scores.values())
    total = top + math.log(sum(math.exp(s - top) for s in scores.values())) - math.log(0.99)
    return {p: s - total for p, s in scores.items()}


class SpellingLattice:
    """Spellings of words by pieces with log probabilities."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Also holds the ends of pieces, without a score: a run of characters that is not even the end of a piece ends the search.
        self.ends: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.ends.update(scores)

    def _steps(self, word: str, end: int) -> Iterator[tuple[int, float]]:
        """(start, score) of each piece that ends at `end`; bytes where no piece does."""
        found = False
        for start in range(end - 1, -1, -1):
            score = self.ends.get(word[start:end], 0.0)
            if score == 0.0:
                break
            if score is not None:
                found = True
                yield start, score
        if not found:
            yield end - 1, _BYTE * len(word[end - 1].encode("utf-8", "surrogatepass"))

    def marginals(self, words: Iterable[str]) -> dict[str, float]:
        """Natural log of each word's probability, summed over all its spellings in log space."""
        out, before, stack = {}, "", [0.0]
        for plain in sorted(words):
            word = MARK + plain
            del stack[_shared(before, word) + 1:]
            for end in range(len(stack), len(word) + 1):
                ways = [stack[start] + score for start, score in self._steps(word, end)]
                top = max(ways)
                stack.append(top if len(ways) == 1 else top + math.log(sum(math.exp(w - top) for w in ways)))
            out[plain], before = stack[-1], word
        return out

    def _best(self, words: Iterable[str]) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
        before, stack = "", [(0.0, 0, 0)]
        for plain in sorted(words):
            word = MARK + plain
            del stack[_shared(before, word) + 1:]
            for end in range(len(stack), len(word) + 1):
                score, start = max([(stack[start][0] + score, start) for start, score in self._steps(word, end)])
                pieces = 1 if word[start:end] in self.scores else len(word[start:end].encode("utf-8", "surrogatepass"))
                stack.append((score, start, stack[start][2] + pieces))
            yield plain, stack
            before = word

    def lengths(self, words: Iterable[str]) -> dict[str, int]:
        """Number of pieces (or bytes) in each word's most probable spelling."""
        return {word: stack[-1][2] for word, stack in self._best(words)}

    def pieces(self, words: Iterable[str], times: Mapping[str, int] | None = None) -> Counter[str]:
        """How often each piece stands in the most probable spellings of the words, each of which counts once or as given."""
        counts: Counter[str] = Counter()
        for plain, stack in self._best(words):
            word, end, n = MARK + plain, len(plain) + 1, times[plain] if times else 1
            while end:
                start = stack[end][1]
                counts[word[start:end]] += n
                end = start
        return counts


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n

"""64-bit hashes of the words and word shingles of a text, computed on whole arrays.

Words are runs of characters other than space and the controls 9 to 13; A-Z
count as a-z.  Every function works on any length of text in pieces of bounded
size, and gives the same hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
_PIECE = 1 << 13
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _PIECE), _powers(_INVERSE, 2 * _PIECE)


def _hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word in lower-cased bytes."""
    hashes, firsts, start = [], [], 0
    while start < len(raw):
        end = raw.find(b" ", start + _PIECE)
        end = len(raw) if end < 0 else end
        piece = np.frombuffer(raw, np.uint8, end - start, start)
        fits = len(piece) <= len(_UP)
        up = _UP if fits else _powers(_BASE, len(piece))
        down = _DOWN if fits else _powers(_INVERSE, len(piece))
        gaps = np.ones(len(piece) + 2, bool)
        gaps[1:-1] = _SPACE[piece]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece.astype(np.uint64) * up[: len(piece)], out=sums[1:])
        hashes.append((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])
        firsts.append(edges[::2] + start)
        start = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(firsts)


def _together(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Lower-cased texts in lists that are worth hashing at once."""
    held, size = [], 0
    for text in texts:
        # Lower-casing bytes touches A-Z only.
        held.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(held[-1])
        if size >= 32 * _PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def words_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, one hash per word, in order.  Short texts are hashed together."""
    for raws in _together(texts):
        hashes, firsts = _hashes(b" ".join(raws))
        bounds = np.searchsorted(firsts, np.cumsum([len(raw) + 1 for raw in raws]))
        start = 0
        for end in bounds:
            yield hashes[start:end]
            start = end


def lines_of(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each list of texts hashed together: their words, and per line the number of its text in the list and its first word.

    Every text has a line more than line breaks.  A line without words has the first word of the next one.
    """
    for raws in _together(texts):
        raw = b" ".join(raws)
        hashes, firsts = _hashes(raw)
        sizes = np.array([len(r) + 1 for r in raws])
        starts = np.cumsum(sizes) - sizes
        lines = np.sort(np.concatenate([starts, np.flatnonzero(np.frombuffer(raw, np.uint8) == ord("\n"))]))
        yield hashes, np.searchsorted(starts, lines, side="right") - 1, np.searchsorted(firsts, lines)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = (total + words[i : i + n]) * np.uint64(_BASE)
    return mix(total)


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order; much faster than ``np.unique`` on short arrays."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def shingle_sets(texts: Iterable[str | None], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles: one for all words of a shorter text, none for an empty text."""
    for words in words_of(texts):
        yield distinct(runs(words, min(length, len(words)))) if len(words) else words


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have an intersection of at least ``percent`` % of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    merged = np.sort(np.concatenate([a, b]))
    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * both >= percent * (len(a) + len(b) - both) and both > 0

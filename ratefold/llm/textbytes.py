"""Vectorised work on texts as UTF-8 bytes, for use inside tasks.

Texts arrive as one Arrow column: a buffer of bytes and the offsets of each
text in it.  The functions here find words and hash them for all texts of a
batch at once.  A polynomial hash over prefix sums gives the hash of any slice
from two look-ups; it is taken modulo 2**64 and then mixed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes looked at together: the arrays made for them take about a hundred times as much.
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
WHITE = frozenset(b" \t\n\v\f\r")


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def lower_table(is_word) -> np.ndarray:
    """256 entries: 0 for a byte outside words, else the byte with A-Z lowered, plus 1."""
    low = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([low[b] + 1 if is_word(low[b]) else 0 for b in range(256)], np.uint16)


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to ``n``."""
    def run(base):
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of value * BASE**i before each position, for ``slice_hash``."""
    up, _ = powers(_room(len(values)))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=out[1:])
    return out


def slice_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end], equal for equal slices wherever they lie."""
    _, down = powers(_room(len(sums) - 1))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _room(n: int) -> int:
    return max(PIECE * 2, 1 << max(n, 1).bit_length())


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the offsets of each text in them.

    Works through pieces of ``PIECE`` bytes that end between texts or, inside a
    longer text, between words."""
    hashes, firsts = [], []
    begin, total = 0, len(data)
    while begin < total:
        end = min(begin + PIECE, total)
        if end < total:
            fit = offsets[np.searchsorted(offsets, end, "right") - 1]
            if fit > begin:
                end = int(fit)
            else:
                end = _gap(data, table, begin, end)
        codes = table[data[begin:end]]
        word = codes != 0
        before = np.zeros(len(word), bool)
        before[1:] = word[:-1]
        cuts = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        before[cuts] = False
        starts = np.flatnonzero(word & ~before)
        after = np.zeros(len(word), bool)
        after[:-1] = word[1:]
        inner = cuts[cuts > 0] - 1
        after[inner] = False
        ends = np.flatnonzero(word & ~after) + 1
        hashes.append(slice_hash(prefix_sums(codes.astype(np.uint64)), starts, ends))
        firsts.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def _gap(data: np.ndarray, table: np.ndarray, begin: int, end: int) -> int:
    """A place between words near ``end``: before it if there is one, else after."""
    gaps = np.flatnonzero(table[data[begin:end]] == 0)
    if len(gaps) and gaps[-1] > 0:
        return begin + int(gaps[-1])
    while end < len(data):
        gaps = np.flatnonzero(table[data[end:end + PIECE]] == 0)
        if len(gaps):
            return end + int(gaps[0])
        end += PIECE
    return len(data)


def _factor(k: int) -> np.uint64:
    """An odd multiplier for each place; unrelated ones, so that texts made of few
    different words do not collide."""
    return mix(np.array([BASE], np.uint64) * np.uint64(k + 1))[0] | np.uint64(1)


def run_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether its text has them."""
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        rolled[:len(words) - k] += words[k:] * _factor(k)
    n = np.diff(offsets)
    left = np.repeat(offsets[1:], n) - np.arange(len(words))
    return mix(rolled + np.uint64(size)), left >= size


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and their offsets.

    A text with fewer words, but not none, counts as one shorter shingle."""
    n = np.diff(offsets)
    hashes, keep = run_hashes(words, offsets, size)
    for text in np.flatnonzero((n > 0) & (n < size)):
        at = offsets[text]
        whole, _ = run_hashes(words[at:offsets[text + 1]], np.array([0, n[text]]), int(n[text]))
        hashes[at], keep[at] = whole[0], True
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    return hashes[keep], np.concatenate([[0], np.cumsum(counts)])


def row_groups(ends: np.ndarray, size: int = PIECE) -> list[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, a longer row alone, so
    that the arrays made for a range stay small."""
    groups, first, rows = [], 0, len(ends) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        groups.append((first, last))
        first = last
    return groups

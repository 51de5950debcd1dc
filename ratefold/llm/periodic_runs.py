"""Stretches of a text that repeat the same few words over and over.

A run is a stretch with a smallest period q: words q apart are equal, over at least
four periods.  So every word of a run occurs four times in it, and a word that is
rarer within a segment lies in no run there and splits the segment.  Smaller segments
have more rare words; splitting goes on until none is left.  Little of an ordinary
text survives, and only that is scanned lag by lag.

A lag's scan first compares words that stand whole lags apart, then hashes of the
stretches between them, and looks at every word only where both agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.textbytes import column_bytes, mix, prefix_sums, row_groups, slice_hash

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Lags up to this one are compared word by word at once.
SHORT_LAG = 4


def splits(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the segments of texts in which no word is too rare for a run.

    ``codes`` numbers the words of all texts, ``ends`` holds the texts' offsets."""
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    width = int(codes.max()) + 1 if len(codes) else 1
    while len(at):
        key = segment * width + codes[at]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        times = np.diff(np.append(heads, len(at)))
        common = np.empty(len(at), bool)
        common[order] = np.repeat(times >= LEAST_PERIODS, times)

        whole = np.ones(int(segment[-1]) + 1, bool)
        whole[segment[~common]] = False
        done = whole[segment]
        edges = np.flatnonzero(np.diff(segment[done], prepend=-1, append=-1))
        stable = at[done]
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first >= LEAST_WORDS:
                yield int(stable[first]), int(stable[last - 1]) + 1

        left = common & ~done
        at, segment = at[left], segment[left]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
        segment = np.cumsum(new) - 1
        long = (np.bincount(segment) >= LEAST_WORDS)[segment] if len(at) else new
        at, segment = at[long], segment[long]


class _Known:
    """Runs found so far, to tell whether a stretch lies in one of them."""

    def __init__(self):
        self.runs: list[tuple[int, int, int]] = []
        self.starts = self.reach = np.zeros(0, np.int64)

    def add(self, starts, ends, period: int) -> None:
        self.runs += [(int(a), int(b), period) for a, b in zip(starts, ends)]
        ordered = np.array(sorted((a, b) for a, b, _ in self.runs), np.int64)
        self.starts, self.reach = ordered[:, 0], np.maximum.accumulate(ordered[:, 1])

    def hold(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.starts, starts, "right") - 1
        if not len(self.starts):
            return at >= 0
        return (at >= 0) & (self.reach[at] >= ends)


def scan_lags(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in one segment."""
    n, known = len(codes), _Known()
    sums = prefix_sums(mix(codes.astype(np.uint64)))
    for lag in range(1, n // LEAST_PERIODS + 1):
        if lag > SHORT_LAG:
            # A run covers three marks in a row, so their words and all between agree.
            marks = codes[::lag]
            same = marks[1:] == marks[:-1]
            at = np.flatnonzero(same[1:] & same[:-1]) * lag
            at = at[~known.hold(at, at + 2 * lag)]
            if not (slice_hash(sums, at, at + lag) == slice_hash(sums, at + lag, at + 2 * lag)).any():
                continue
        equal = np.zeros(n - lag + 2, np.int8)
        equal[1:-1] = codes[lag:] == codes[:-lag]
        edges = np.flatnonzero(np.diff(equal))
        starts, ends = edges[::2], edges[1::2] + lag
        long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        starts, ends = starts[long], ends[long]
        # What lies in a run of a smaller period has that period itself.
        new = ~known.hold(starts, ends)
        if new.any():
            known.add(starts[new], ends[new], lag)
            if known.hold(np.array([0]), np.array([n]))[0]:
                break
    return known.runs


def find_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs, in words, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    # bytes.split() cuts at the six ASCII blanks only.
    parts = [np.fromiter(map(numbers.__getitem__, text.split()), np.int64) for text in texts]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    codes = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last in splits(codes, ends):
        row = int(np.searchsorted(ends, first, "right")) - 1
        shift = first - int(ends[row])
        runs[row] += [(a + shift, b - a, q) for a, b, q in scan_lags(codes[first:last])]
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, joined by one blank, with one period left of each run."""
    words = text.split()
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period), counted in words from 0, of every stretch
    that repeats its first ``period`` words, ordered by start and period.  It holds at
    least four periods and six words, has no smaller period, and cannot be extended.
    ``collapsed`` is the text with only the first period of each run left and single
    blanks between words; a word that any run drops is gone.  NULL and blank texts have
    no runs and collapse to an empty text.  Rows are independent of each other, so NULL
    and repeated ids are kept as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = column_bytes(batch.column(1))
            for first, last in row_groups(ends):
                texts = [data[a:b].tobytes() for a, b in zip(ends[first:last], ends[first + 1:last + 1])]
                found = find_runs(texts)
                lists = [[{"start": a, "length": n, "period": q} for a, n, q in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(lists, RUNS),
                     pa.array([collapse(*x) for x in zip(texts, found)], pa.binary()).cast(pa.string())],
                    ["id", "runs", "collapsed"])

    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return (given.mapInArrow(run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, "
                                  "collapsed string")
            .withColumnRenamed("id", id_column))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

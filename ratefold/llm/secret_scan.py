"""Secrets in texts: fixed patterns, and formats learned from what they catch.

Fixed patterns find credentials; other long tokens with letters and digits are
candidates.  A first scan draws a sample of the credentials.  For each kind of credential, a prefix tree of labelled values
is generalised to a probabilistic automaton by merging states whose continuations
are statistically compatible.  Candidates that some automaton finds as likely as the
credentials it was not shown are reported as ``learned`` spans.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

# Labelled values of one kind that the automata are inferred from, at most.
LABELLED_VALUES = 500
MERGE_RISK = 0.05
# Share of held-out credentials that the likelihood limit may miss.
MISSED = 0.05


def find_spans(text: str) -> tuple[list[tuple[int, int, int, str]], list[tuple[int, int, str]]]:
    """((start, kind, end, value) by pattern, (start, end, value) of candidates)."""
    spans = []
    low = text.encode("utf-8", "replace").lower()
    if any(name in low for name in NAMES):
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    candidates = []
    for m in TOKEN.finditer(text):
        value = m[0]
        if value.isalpha() or not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value):
            continue
        candidates.append((m.start(), m.end(), value))
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    spans.sort()
    free = [c for c in candidates if not any(s[0] < c[1] and c[0] < s[2] for s in spans)]
    return spans, free


class Automaton:
    """A probabilistic automaton over lower-cased characters.

    ``next[state]`` maps a character to (state, times taken); ``ends[state]`` counts
    values that end there."""

    def __init__(self, values: list[str]):
        self.next: list[dict[str, list[int]]] = [{}]
        self.ends = [0]
        for value in values:
            state = 0
            for char in value.lower():
                edge = self.next[state].setdefault(char, [len(self.next), 0])
                if edge[0] == len(self.next):
                    self.next.append({})
                    self.ends.append(0)
                edge[1] += 1
                state = edge[0]
            self.ends[state] += 1
        self._generalise()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.next[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states' endings and continuations could be one state's."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_RISK)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for char in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(char, (None, 0)), self.next[b].get(char, (None, 0))
                if abs(x[1] / n - y[1] / m) > bound:
                    return False
                if x[1] and y[1]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree at ``tree`` to the states from ``into``."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.ends[into] += self.ends[tree]
            for char, (child, n) in self.next[tree].items():
                if char in self.next[into]:
                    edge = self.next[into][char]
                    edge[1] += n
                    pairs.append((edge[0], child))
                else:
                    self.next[into][char] = [child, n]

    def _generalise(self) -> None:
        """Merge states in breadth-first order: each state that follows a settled one
        joins the first settled state it is compatible with, or settles."""
        settled, i = [0], 0
        while i < len(settled):
            for char in sorted(self.next[settled[i]]):
                edge = self.next[settled[i]][char]
                if edge[0] in settled:
                    continue
                match = next((s for s in settled if self._compatible(s, edge[0])), None)
                if match is None:
                    settled.append(edge[0])
                else:
                    tree, edge[0] = edge[0], match
                    self._fold(match, tree)
            i += 1
            # Folding can give an earlier settled state a new, unsettled successor.
            if i == len(settled):
                i = next((k for k, s in enumerate(settled)
                          if any(e[0] not in settled for e in self.next[s].values())), i)
        number = {state: n for n, state in enumerate(settled)}
        self.next = [{c: [number[t], n] for c, (t, n) in self.next[s].items()} for s in settled]
        self.ends = [self.ends[s] for s in settled]

    def likelihood(self, value: str) -> float:
        """Mean log2 probability of a character, smoothed for unseen ones."""
        state, total = 0, 0.0
        for char in value.lower():
            target, n = self.next[state].get(char, (0, 0))
            total += math.log2((n + 0.01) / (self._total(state) + 1))
            state = target
        return total / len(value)


def learn_formats(labelled: dict[str, list[str]]) -> list[tuple[Automaton, float]]:
    """An automaton and its likelihood limit for each kind with enough values.

    A fifth of the values is kept out of inference and sets the limit."""
    formats = []
    for kind in sorted(labelled):
        values = sorted(set(labelled[kind]))
        held, shown = values[::5], [v for i, v in enumerate(values) if i % 5]
        if len(held) >= 5:
            automaton = Automaton(shown)
            scores = sorted(automaton.likelihood(v) for v in held)
            formats.append((automaton, scores[int(len(scores) * MISSED)]))
    return formats


def _order(value: str) -> int:
    """A fixed random order, in which the sample is drawn."""
    return zlib.crc32(value.encode("utf-8", "replace"))


def labelled_values(given: DataFrame) -> dict[str, list[str]]:
    """Up to ``LABELLED_VALUES`` different values of each kind that the patterns find in
    ``given(id, text)``: the first ones in a fixed random order.

    Every task keeps no more than that, and no value is written to a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[set[str]] = [set() for _ in KINDS[:-1]]
        for batch in batches:
            for text in batch.column(1):
                for _, kind, _, value in find_spans(text.as_py())[0]:
                    first[kind].add(value)
                    if len(first[kind]) > 2 * LABELLED_VALUES:
                        first[kind] = set(sorted(first[kind], key=_order)[:LABELLED_VALUES])
        rows = [(kind, _order(v), v) for kind, values in enumerate(first) for v in values]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.string()))],
            ["kind", "place", "value"])

    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))
    values = given.mapInArrow(run, "kind int, place long, value string").distinct()
    drawn = values.withColumn("rank", rank).where(F.col("rank") <= LABELLED_VALUES).collect()
    return {name: [r["value"] for r in drawn if r["kind"] == kind] for kind, name in enumerate(KINDS[:-1])}


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, kind, end).

    ``kind`` is a position in ``KINDS``; places count code points, the end is
    exclusive; spans are in order.  A NULL or empty text has none.  Each row is a
    document of its own.  With too few labelled credentials to learn from, only the
    patterns' spans are returned.
    """
    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    formats = learn_formats(labelled_values(given))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans, candidates = find_spans(value.as_py())
                found = [(start, kind, end) for start, kind, end, _ in spans]
                found += [(start, len(KINDS) - 1, end) for start, end, token in candidates
                          if any(automaton.likelihood(token) >= limit for automaton, limit in formats)]
                rows.append([dict(zip(("start", "kind", "end"), s)) for s in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, span)], ["id", "spans"])

    kind = given.schema["id"].dataType.simpleString()
    return (given.mapInArrow(scan, f"id {kind}, spans array<struct<start: int, kind: int, end: int>>")
            .withColumnRenamed("id", id_column))

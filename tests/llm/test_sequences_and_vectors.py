"""Periodic runs, shared turns and similar vectors, against brute force on invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from ratefold.llm import conversation_trie, periodic_runs, queries, vector_links

WORD = r"[^\x20\x09-\x0D]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- periodic runs -----------------------------------------------------------

def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length, seen = j - i + q, words[i:j + q]
            smallest = not any(seen[p:] == seen[:-p] for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and smallest:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, size: int) -> str:
    words: list[str] = []
    while len(words) < size:
        block = [rng.choice("abcdé") for _ in range(rng.randrange(1, 9))]
        words += (block * 8)[:rng.randrange(len(block) * 7)] + [f"x{rng.randrange(40)}"] * rng.randrange(3)
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        texts = [repetitive(rng, rng.randrange(120)) for _ in range(3)]
        assert periodic_runs.find_runs([t.encode() for t in texts]) == [runs_of(t.split()) for t in texts]


def test_long_runs_are_found_quickly():
    assert periodic_runs.find_runs([b"x " * 300_000]) == [[(0, 300_000, 1)]]
    text = " ".join(str(i % 900) for i in range(9000)) + " z" + " a b" * 5000
    assert periodic_runs.find_runs([text.encode()]) == [[(0, 9000, 900), (9001, 10_000, 2)]]


def test_report_of_periodic_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "a " * 9] + [repetitive(rng, 60) for _ in range(40)]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(None, "b " * 7, None), (4, "c", None)],
                               "doc_id long, text string, runs string")
    want = []
    for doc_id, text in [(r[0], r[1] or "") for r in df.collect()]:
        words = re.findall(WORD, text)
        runs = runs_of(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        want.append((doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
                     sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    got = [tuple(r) for r in queries.periodic_texts(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert queries.periodic_texts(df.limit(0)).count() == 0


# -- shared turns ------------------------------------------------------------

def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children, totals, out = defaultdict(list), defaultdict(list), {}, {}
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        below, ids = [totals[c] for c in children[path]], members[path]
        words = len(re.findall(WORD, path[-1][1])) if path else 0
        totals[path] = (sum(n for n, _ in below) or 1, sum(s for _, s in below) + (len(ids) - 1) * words)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        out[ids[0], len(path)] = (members[path[:-1]][0] if path else None, len(ids), len(children[path]),
                                  *totals[path], sha(ends))
    return out


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LIST_RANGE", 7)
    rng = random.Random(2)
    invented: dict[int, list[tuple[str, str]]] = {}
    for c in rng.sample(range(400), 90):
        copied = rng.choice([[], *invented.values()])[:rng.randrange(40)]
        invented[c] = copied + [("user", rng.choice(["hi there", "", " go  on\n", "x"])) for _ in range(rng.randrange(12))]
    rows = [(c, None if i == 0 else i, None if role == "" else role, text or None, "extra")
            for c, turns in invented.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, depth string"
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", None)], schema).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in [*invented, None]], "conv_id long")
    got = [tuple(r) for r in conversation_trie.build_trie(df, everyone).collect()]
    assert {r[:2]: r[2:] for r in got} == trie_of(invented)
    assert len(got) == len({r[:2] for r in got})
    alone = [tuple(r) for r in conversation_trie.build_trie(df.limit(0), everyone.limit(2)).collect()]
    assert len(alone) == 1 and alone[0][1:5] == (0, None, min(2, len(invented)), 0)
    assert conversation_trie.build_trie(df.limit(0)).count() == 0


def test_equal_turns_are_ordered_and_repeated_rows_stay(spark):
    rows = [(7, 1, "b", "y"), (7, 1, "a", "z"), (7, 1, "a", "z"), (7, None, None, None), (9, 1, "c", "only")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r) for r in conversation_trie.number_turns(df).select("conv_id", "place", "role", "text").collect())
    assert got == [(7, 0, "", ""), (7, 1, "a", "z"), (7, 2, "a", "z"), (7, 3, "b", "y"), (9, 0, "c", "only")]


# -- similar vectors ---------------------------------------------------------

@pytest.mark.parametrize("part_rows", [25, 4096])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_links, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_links, "GUEST_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6))
    vectors = [[float(x) for x in np.float32(centres[rng.integers(30)] + rng.normal(size=6) * rng.choice([0, 0.1, 0.3]))]
               for _ in range(220)]
    odd = [None, [], [0.0] * 6, [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0, 2.0], [2.0, 4.0], [3.0],
           [1e-30] * 6, [1e30] * 6]
    rows = [(i * 3 % 691, v, "extra") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string")

    unit = [None if not v or None in v or not np.isfinite(v).all() or not any(v)
            else np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for _, v, _ in rows]
    links = defaultdict(set)
    for i, a in enumerate(unit):
        for j, b in enumerate(unit[:i]):
            if a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95:
                links[i].add(j)
                links[j].add(i)
    want = {}
    for i, row in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = {k for j in new for k in links[j]} - reached
            reached |= new
        first = min(rows[j][0] for j in reached)
        want[row[0]] = (len(links[i]), first, first == row[0])
    assert {r[0]: tuple(r)[1:] for r in vector_links.link_vectors(df).collect()} == want
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_repeated_and_null_ids_of_vectors(spark):
    df = spark.createDataFrame([(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0])],
                               "vec_id long, embedding array<double>")
    got = sorted((tuple(r) for r in vector_links.link_vectors(df).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True)], key=str)

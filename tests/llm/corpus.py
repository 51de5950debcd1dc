"""Small corpora, invented for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"


def words(rng: random.Random, n: int, size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


def texts(seed: int = 1) -> list[str | None]:
    """Plain texts, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    out: list[str | None] = [words(rng, rng.randrange(5, 300)) for _ in range(40)]
    for text in list(out[:12]):
        parts = text.split(" ")
        for _ in range(4):
            edited = list(parts)
            edited[rng.randrange(len(edited))] = "Changed"
            out.append(" ".join(edited))
        out.append(text)
    passage = words(rng, 60)
    out += [f"{words(rng, 20)}\n{passage}\n{words(rng, 9)}" for _ in range(7)]
    return out + [None, "", " \n\t", "one", "é" * 150, "ab" * 300, "x " * 400, words(rng, 9000), "\x00\n\x1f 12 -- 3"]


def documents(spark, seed: int = 1):
    """(rows, DataFrame) with NULLs in every other column and clashing extra names."""
    rows = [(i * 3 + 1, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "extra")
            for i, text in enumerate(texts(seed))]
    random.Random(seed).shuffle(rows)
    return rows, spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)

"""Mixing sources to target weights by fitting each source's word budget.

Documents are counted by source and exact length.  A source whose budget exceeds
its size is taken whole as often as it fits; what remains of the budget is filled
from the length counts: an even share of every length first, then whole documents
while they fit, and the last stretch, which has room for the longest document, by
bounded-knapsack dynamic programming.  Where documents taken once miss the budget, as when
one of them is longer than it, they may be taken again, as often as repeats are allowed.
The chosen number of documents of each length is then drawn by a seeded hash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratefold.llm.store import written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
# Words of a budget left to dynamic programming at least; its arrays hold one entry a word.
EXACT_WORDS = 50_000
# A stretch of so many words is not widened further to come closer to the budget.
WIDEST_WORDS = 2_000_000
# Documents of one source and length that are ranked together.
DRAW_ROWS = 10_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_targets(sizes: list[int], weights: list[float], total: float,
                  max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``max_repeats`` times its size,
    and what is cut off is shared again by weight among the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = max_repeats * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def subset_sum(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many items of each length to take so that their sum comes as close to
    ``budget`` as any choice does, by bounded-knapsack programming.

    ``counts`` maps length to available items.  A length with n items enters as bundles
    of 1, 2, 4, ... items; for every sum that can be the closest, one array holds the
    bundle that reached it first."""
    most = budget + min(budget, max(counts, default=0))
    first, bundles = np.full(most + 1, -1, np.int32), [(0, 0)]
    first[0] = 0
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], most // length if length else 0), 1
        while left > 0:
            n = min(bundle, left)
            above = first[length * n:]
            above[(first[:len(above)] >= 0) & (above < 0)] = len(bundles)
            bundles.append((length, n))
            left, bundle = left - n, bundle * 2
        if first[budget] >= 0:
            break
    reached = first >= 0
    at = budget - int(reached[budget::-1].argmax())
    over = int(reached[budget:].argmax())
    if reached[budget + over] and over < budget - at:
        at = budget + over
    taken: dict[int, int] = {}
    while at:
        length, n = bundles[first[at]]
        taken[length] = taken.get(length, 0) + n
        at -= length * n
    return taken


def _fill(counts: dict[int, int], budget: int, stretch: int, free: int) -> dict[int, int]:
    """An even share of every length, whole documents while they fit, and the last
    ``stretch`` words by knapsack; the shortest documents, up to ``free`` words of them,
    are left to the knapsack alone."""
    dealt = dict(counts)
    for length in sorted(filter(None, counts)):
        n = min(counts[length], free // length)
        dealt[length] -= n
        free -= length * n
    total = sum(length * n for length, n in dealt.items())
    # Leave about half the stretch open below an even share of every length.
    share = min(1, max(0, budget - stretch // 2) / total) if total else 0
    taken = {length: int(n * share) for length, n in dealt.items()}
    left = budget - sum(length * n for length, n in taken.items())
    for length in sorted(filter(None, dealt), reverse=True):
        if left <= stretch:
            break
        more = min(dealt[length] - taken[length], (left - stretch // 2) // length)
        taken[length] += more
        left -= length * more
    rest = {length: counts[length] - taken[length] for length in counts if length}
    for length, n in subset_sum(rest, left).items():
        taken[length] += n
    return taken


def fit_budget(counts: dict[int, int], budget: int, exact_words: int = EXACT_WORDS) -> dict[int, int]:
    """Documents to take of each length for ``budget`` words (less than all).

    The knapsack's stretch holds the longest document twice, so that no document is too
    long for it.  While the budget is missed, the stretch grows, up to the whole budget
    or ``WIDEST_WORDS``."""
    if budget >= sum(length * n for length, n in counts.items()):
        return dict(counts)
    unit = math.gcd(*counts)
    least = min(budget % unit, -budget % unit)
    stretch = max(exact_words, 2 * max(counts))
    best, missed = {}, math.inf
    while True:
        for free in (0, stretch // 2):
            taken = _fill(counts, budget, stretch, free)
            off = abs(budget - sum(length * n for length, n in taken.items()))
            if off < missed:
                best, missed = taken, off
            if missed == least:
                return best
        if stretch >= min(2 * budget, WIDEST_WORDS):
            return best
        stretch *= 4


def fit_copies(counts: dict[int, int], budget: int, copies: int) -> dict[int, int]:
    """``fit_budget`` with every document once or, if that comes closer, up to ``copies``
    times."""
    def missed(taken: dict[int, int]) -> int:
        return abs(budget - sum(length * n for length, n in taken.items()))

    once = fit_budget(counts, budget)
    if copies < 2 or not missed(once):
        return once
    return min(once, fit_budget({length: n * copies for length, n in counts.items()}, budget), key=missed)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    Sources in code point order, NULL last, weigh ``weights`` in turn.  Returns the
    id, ``source``, ``size`` (words), ``source_size``, ``target`` of its source and
    ``taken``, a multiple of the size of at most ``max_repeats`` times.  The same
    ``seed`` and rows give the same mix.  Rows that repeat an id are documents of
    their own, NULL ids too; a document without words takes nothing.  The list of
    sources, one row each, is held by the driver; an empty table gives no rows.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    rows = written(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"), draw.alias("draw")), "mix-sizes")
    lengths = written(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")

    sizes = {r["source"]: r["words"] for r in
             lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    shares = share_targets([sizes[s] for s in names],
                           [weights[i % len(weights)] for i in range(len(names))],
                           sum(sizes.values()), max_repeats)
    targets = spark.createDataFrame(
        [(s, sizes[s], t) for s, t in zip(names, shares)],
        "target_source string, source_size long, target double")

    def fit(keys, counts: pd.DataFrame) -> pd.DataFrame:
        size, target = int(counts["source_size"].iloc[0]), float(counts["target"].iloc[0])
        passes = int(target // size) if size else 0
        left = round(target - passes * size)
        taken = fit_copies(dict(zip(counts["size"].tolist(), counts["n"].tolist())), left,
                           int(max_repeats) - passes)
        return pd.DataFrame({
            "fit_source": counts["source"], "fit_size": counts["size"], "n": counts["n"],
            "source_size": size, "target": target, "passes": passes,
            "chosen": [taken.get(s, 0) for s in counts["size"].tolist()]})

    # One row per source and exact length: as many as the longest text has words at most.
    chosen = written(
        lengths.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
        .groupBy("source").applyInPandas(
            fit, "fit_source string, fit_size long, n long, source_size long, target double, "
                 "passes long, chosen long"), "mix-chosen")

    # The seeded order of a length is ranked in pieces of about DRAW_ROWS documents.
    unit = F.shiftrightunsigned("draw", 11).cast("double") / float(1 << 53)
    placed = (rows.join(chosen, F.col("source").eqNullSafe(F.col("fit_source"))
                        & (F.col("size") == F.col("fit_size")))
              .withColumn("piece", F.floor(unit * F.ceil(F.col("n") / DRAW_ROWS))))
    before = (Window.partitionBy("fit_source", "fit_size").orderBy("piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = (placed.groupBy("fit_source", "fit_size", "piece").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.col("fit_source").alias("a_source"), F.col("fit_size").alias("a_size"),
                     F.col("piece").alias("a_piece"),
                     F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead")))
    rank = F.row_number().over(
        Window.partitionBy("fit_source", "fit_size", "piece").orderBy("draw", "id"))
    drawn = (placed.withColumn("rank", rank)
             .join(ahead, F.col("fit_source").eqNullSafe(F.col("a_source"))
                   & (F.col("fit_size") == F.col("a_size")) & (F.col("piece") == F.col("a_piece"))))
    # Copies go to all documents of the length alike; those left over, to the first ones.
    extra = (F.floor(F.col("chosen") / F.col("n"))
             + F.when(F.col("ahead") + F.col("rank") <= F.col("chosen") % F.col("n"), 1).otherwise(0))
    return drawn.select(F.col("id").alias(id_column), F.col("source").alias(source), "size",
                        "source_size", "target",
                        (F.col("size") * (F.col("passes") + extra)).alias("taken"))

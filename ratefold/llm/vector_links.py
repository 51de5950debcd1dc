"""Vectors that point in nearly the same direction, found exactly.

Vectors of length one are as far apart as their angle is wide, so "cosine of at least
0.95" means "within a certain distance".  Pivots cut the vectors into cells, each vector
going to its nearest pivot.  By the triangle inequality a vector within that distance of
some member of another cell lies near the border between the two pivots; only such
vectors are sent there as guests, and to one of the two cells only.  Cells are then
joined each on its own.

Equal vectors are one vector with a weight, and a large cell is dealt out over several
parts that are guests of each other.  So a task holds a bounded number of members and
reads its guests as a stream.  It returns counts, and just enough links to connect what
it found.

In many dimensions, vectors without any structure lie near every border.  They are all
compared then, which is exact but grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.components import components
from ratefold.llm.store import written

COSINE = 0.95
# Members that one task holds, and guests that it compares with them at a time.
PART_ROWS = 4096
GUEST_ROWS = 1024
# Pivots; their number bounds what is sent to every task.
LEAST_PIVOTS, MOST_PIVOTS = 12, 1024


def units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column without nulls, all of one size, with length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Dividing by the largest component first keeps very large and small ones finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distance(cosine: np.ndarray) -> np.ndarray:
    """How far apart vectors of length one are."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def border_distance(near: np.ndarray, pivots: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Least distance of each vector from the cell of every pivot.

    ``near`` holds the cosines of vectors and pivots.  The border between two cells is the
    plane half-way between their pivots."""
    apart = np.maximum(distance(pivots @ pivots.T), 1e-15)[home]
    return (near[np.arange(len(near)), home][:, None] - near) / apart


def _is_guest(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of two parts sends its members to the other: by turns, so that every part
    has about as many guests."""
    return (own != other) & ((own < other) == ((own + other) % 2 == 1))


def _homes(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors(node, weight, vector)`` with the ``cell`` of the nearest pivot and the
    cosine to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = units(batch.column(2)) @ pivots.T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.argmax(axis=1), pa.int32()), pa.array(near.max(axis=1))],
                    ["node", "weight", "vector", "cell", "near"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"node long, weight long, vector {kind}, cell int, near double")


def _dealt(homes: DataFrame, pivots: np.ndarray, members: np.ndarray, radius: np.ndarray,
           reach: float) -> DataFrame:
    """Every vector once for its own part and once for each part it is a guest of.

    ``members`` and ``radius`` hold the number of vectors in each cell and how far from its
    pivot they lie at most."""
    parts = -(-members // PART_ROWS)
    first_part = np.cumsum(parts) - parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in (large.slice(at, GUEST_ROWS) for at in range(0, large.num_rows, GUEST_ROWS)):
                home = batch.column(3).to_numpy()
                near = units(batch.column(2)) @ pivots.T
                node = batch.column(0).to_numpy()
                own = first_part[home] + node % parts[home]
                row, cell = np.nonzero((border_distance(near, pivots, home) <= reach)
                                       & (distance(near) <= radius + reach))
                each = parts[cell]
                row, cell = np.repeat(row, each), np.repeat(cell, each)
                part = first_part[cell] + np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
                goes = _is_guest(own[row], part)
                row, part = row[goes], part[goes]
                rows = pa.array(np.concatenate([np.arange(len(node)), row]))
                guest = np.concatenate([np.zeros(len(node), bool), np.ones(len(row), bool)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, part]), pa.int32()), pa.array(guest)]
                    + [batch.column(k).take(rows) for k in range(3)], ["part", "guest", "node", "weight", "vector"])

    kind = homes.schema["vector"].dataType.simpleString()
    return homes.mapInArrow(run, f"part int, guest boolean, node long, weight long, vector {kind}")


class Cell:
    """The members of one part, which guests are compared with."""

    def __init__(self, cosine: float):
        self.cosine = cosine
        self.nodes = self.weights = self.counts = np.zeros(0, np.int64)
        self.exact = self.short = None
        self.links: list[tuple[int, int]] = []

    def close(self, nodes: np.ndarray, weights: np.ndarray, exact: np.ndarray) -> None:
        """Take the members in and compare them with each other."""
        self.nodes, self.weights, self.exact = nodes, weights, exact
        self.short = exact.astype(np.float32)
        self.counts = np.zeros(len(nodes), np.int64)
        self.label = np.arange(len(nodes))
        for at in range(0, len(nodes), GUEST_ROWS):
            rows = slice(at, at + GUEST_ROWS)
            linked = self.linked(exact[rows])
            own = np.arange(len(linked))
            linked[own, own + at] = False
            self.counts[rows] += linked @ weights
            self.join(nodes[rows], linked)

    def linked(self, exact: np.ndarray) -> np.ndarray:
        """Which vectors and members are similar enough.  Single precision decides the
        clear cases, double precision the rest."""
        near = exact.astype(np.float32) @ self.short.T
        doubt = (exact.shape[1] + 16) * 2.0 ** -23
        out = near >= self.cosine
        row, member = np.nonzero(np.abs(near - self.cosine) <= doubt)
        for at in range(0, len(row), 1 << 16):
            a, b = row[at:at + (1 << 16)], member[at:at + (1 << 16)]
            out[a, b] = (exact[a] * self.exact[b]).sum(axis=1) >= self.cosine
        return out

    def join(self, nodes: np.ndarray, linked: np.ndarray) -> None:
        """Keep links that connect what is not connected yet."""
        for row in np.flatnonzero(linked.any(axis=1)):
            members = np.flatnonzero(linked[row])
            labels, first = np.unique(self.label[members], return_index=True)
            self.links += [(int(nodes[row]), int(self.nodes[m])) for m in members[first]]
            if len(labels) > 1:
                self.label[np.isin(self.label, labels[1:])] = labels[0]

    def meet(self, nodes: np.ndarray, weights: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """Compare guests with the members; the guests' counts."""
        linked = self.linked(exact)
        self.counts += weights @ linked
        self.join(nodes, linked)
        return linked @ self.weights


def _joined(dealt: DataFrame, cosine: float) -> DataFrame:
    """(node, other, n): links between nodes, and counts of links where ``other`` is NULL."""
    def rows_of(nodes, counts, links) -> pa.RecordBatch:
        some = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[some].tolist() + [a for a, _ in links], pa.int64()),
             pa.array([None] * len(some) + [b for _, b in links], pa.int64()),
             pa.array(counts[some].tolist() + [0] * len(links), pa.int64())], ["node", "other", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, cell, waiting = None, None, []

        def closed():
            if waiting:
                cell.close(*[np.concatenate(x) for x in zip(*waiting)])
                waiting.clear()

        for large in batches:
            for batch in (large.slice(at, GUEST_ROWS) for at in range(0, large.num_rows, GUEST_ROWS)):
                parts, guests = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
                edges = np.flatnonzero(np.diff(parts * 2 + guests, prepend=-1)).tolist() + [len(parts)]
                values = (batch.column(2).to_numpy(), batch.column(3).to_numpy(), units(batch.column(4)))
                for a, b in zip(edges[:-1], edges[1:]):
                    if parts[a] != part:
                        if cell:
                            closed()
                            yield rows_of(cell.nodes, cell.counts, cell.links)
                        part, cell = parts[a], Cell(cosine)
                    rows = [v[a:b] for v in values]
                    if not guests[a]:
                        waiting.append(rows)
                        continue
                    closed()
                    # A part that has guests only holds nothing to compare them with.
                    if len(cell.nodes):
                        counts = cell.meet(*rows)
                        yield rows_of(rows[0], counts, cell.links)
                        cell.links = []
        if cell:
            closed()
            yield rows_of(cell.nodes, cell.counts, cell.links)

    return (dealt.repartition("part").sortWithinPartitions("part", "guest")
            .mapInArrow(run, "node long, other long, n long"))


def _pivots(vectors: DataFrame, number: int) -> np.ndarray:
    """``number`` different vectors, the same ones in every run."""
    found = vectors.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(number).toArrow()
    return np.unique(units(found["vector"].combine_chunks()), axis=0)


def link_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 cosine: float = COSINE) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked when the cosine of their vectors, in double precision, is at
    least ``cosine`` (above 0).  ``n_links`` counts the other rows linked directly; the
    component is named by the smallest id reachable by links, and that row is kept.
    Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite component, are
    linked with nothing; vectors of different sizes are never linked.  Each row is a
    vector of its own: rows that repeat an id and a vector are linked with each other.
    NULL ids name a component only if it has no other.
    """
    spark = rows.sparkSession
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
              & F.exists(vector, lambda x: x != 0))
    given = written(rows.select(F.col(id_column).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
                    .withColumn("row", F.monotonically_increasing_id()), "vectors")
    # Equal vectors are linked with each other, and have the same links.
    classes = written(given.where(F.col("vector").isNotNull()).groupBy("vector")
                      .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("weight"))
                      .select("node", "weight", "vector"), "vector-classes")
    found = spark.createDataFrame([], "node long, other long, n long")
    sizes = classes.groupBy(F.size("vector").alias("size")).count().where(F.col("count") > 1).collect()
    for size, n in sizes:
        found = found.unionByName(_links_of_size(classes.where(F.size("vector") == size), n, cosine))
    found = written(found, "vector-links")
    counts = found.where(F.col("other").isNull()).groupBy("node").agg(F.sum("n").alias("n"))
    labels = components(found.where(F.col("other").isNotNull()).select(F.col("node").alias("a"),
                                                                      F.col("other").alias("b")))
    named = written(classes.select("vector", "node", "weight")
                    .join(counts.withColumnRenamed("node", "counted"), F.col("node") == F.col("counted"), "left")
                    .join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left")
                    .select(F.col("vector").alias("of_vector"), F.coalesce("component", "node").alias("component"),
                            (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "vector-classes")
    placed = written(given.join(named, F.col("vector") == F.col("of_vector"), "left")
                     .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                             F.coalesce("component", "row").alias("component")), "vector-groups")
    least = written(placed.groupBy("component").agg(F.min("id").alias("component_id"))
                    .withColumnRenamed("component", "named"), "group-names")
    return (placed.join(least, F.col("component") == F.col("named"))
            .select(F.col("id").alias(id_column), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _links_of_size(classes: DataFrame, n: int, cosine: float) -> DataFrame:
    pivots = _pivots(classes, min(max(LEAST_PIVOTS, math.ceil(n / PART_ROWS)), MOST_PIVOTS))
    homes = written(_homes(classes, pivots), "vector-cells")
    members, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, count, least in homes.groupBy("cell").agg(F.count(F.lit(1)), F.min("near")).collect():
        members[cell], radius[cell] = count, distance(np.float64(least))
    # A little more than the distance itself, for rounding.
    return _joined(_dealt(homes, pivots, members, radius, float(distance(np.float64(cosine))) + 1e-6), cosine)

"""Near duplicates by MinHash with sequential Bayesian verification.

Texts with equal shingle sets are one class and compared once.  Classes that agree on
a whole band of their signatures meet in a bucket.  Within a bucket, signatures are
compared batch by batch; a pair leaves as soon as the posterior probability that it is
similar enough falls below a chosen miss probability.  Survivors are confirmed on
their full shingle sets.

Only links between different components matter, so pairs inside one component are
skipped, buckets are worked through in rounds of bands, and a bucket that lies in one
component by then is left out.  Of buckets with the same members, as similar texts leave
in many bands, one is enough.  A large bucket is cut into blocks, and every pair of blocks
is a task's work of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import sketch
from ratefold.llm.components import components
from ratefold.llm.store import written
from ratefold.llm.textbytes import (
    WHITE,
    column_bytes,
    lower_table,
    mix,
    row_groups,
    shingle_hashes,
    word_hashes,
)

SHINGLE_WORDS = 5
SIMILARITY = 85  # percent
HASHES = 200  # in a signature, at most
UNMET = 3e-7  # chance that a pair just similar enough shares no band
BAND_NUMBERS = 256
MISS = 1e-8
BATCH_HASHES = 32
# First bands of the rounds; most groups are linked after the first round.
ROUNDS = (0, 2)
# Members of a bucket in one block, and shingles that they hold together.
BLOCK_ROWS = 2000
BLOCK_SHINGLES = 1 << 23

WORD_BYTES = lower_table(lambda b: b not in WHITE)
_random = np.random.default_rng(1)
FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, HASHES, np.uint32)


def band_shape(percent: int) -> tuple[int, int]:
    """(bands, hashes in each): the longest bands of which ``HASHES`` hashes hold enough
    for a pair of ``percent`` similarity to share one, but for a chance of ``UNMET``."""
    def apart(rows, bands):
        return (1 - (percent / 100) ** rows) ** bands
    rows = max((r for r in range(1, HASHES + 1) if apart(r, HASHES // r) <= UNMET), default=1)
    return next((b for b in range(1, HASHES // rows) if apart(rows, b) <= UNMET), HASHES // rows), rows


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingle hashes, offsets) for ranges of the rows."""
    data, ends = column_bytes(texts)
    for first, last in row_groups(ends):
        words, offsets = word_hashes(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], WORD_BYTES)
        hashes, offsets = shingle_hashes(words, offsets, SHINGLE_WORDS)
        sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """MinHash signature of ``size`` hashes of each set; sets without shingles are skipped."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), size), np.uint32)
    if len(starts):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(FACTORS[:size], SHIFTS[:size])):
            out[:, k] = np.minimum.reduceat(low * factor + shift, starts)
    return out


def band_hashes(signature: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """A 64-bit hash of each band; the band's number is in its last bits."""
    out = np.zeros((len(signature), bands), np.uint64)
    for k in range(band_rows):
        out = mix(out + signature[:, k::band_rows].astype(np.uint64) + np.uint64(k + 1))
    return out & ~np.uint64(BAND_NUMBERS - 1) | np.arange(bands, dtype=np.uint64)


def set_identity(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, equal for equal sets."""
    def sums(values):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return total[offsets[1:]] - total[offsets[:-1]]
    return sums(mix(hashes)), sums(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))


def _scan(docs: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """(id, text_key, n_shingles, set1, set2, bands) of ``docs(id, text_key, text)``."""
    size = math.prod(shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch.column(2)):
                n, (one, two) = np.diff(offsets), set_identity(hashes, offsets)
                bands = band_hashes(signatures(hashes, offsets, size), *shape).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, shape[0], 0))]).astype(np.int32)
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(one.view(np.int64)),
                     pa.array(two.view(np.int64)), pa.ListArray.from_arrays(ends, bands.ravel())],
                    ["id", "text_key", "n_shingles", "set1", "set2", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, text_key long, n_shingles long, set1 long, set2 long, "
                                "bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(set1, set2, signature, shingles) of ``docs(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets in shingle_sets(batch.column(0)):
                keep = np.diff(offsets) > 0
                one, two = set_identity(hashes, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[keep].view(np.int64)), pa.array(two[keep].view(np.int64)),
                     pa.array([row.tobytes() for row in signatures(hashes, offsets, size)], pa.binary()),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1][keep], offsets[1:][keep])],
                              pa.binary())], ["set1", "set2", "signature", "shingles"])

    return docs.mapInArrow(run, "set1 long, set2 long, signature binary, shingles binary")


def least_matches(hashes: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal hashes of ``hashes`` at which the posterior probability of at
    least ``similarity`` (uniform prior) is not below ``miss``."""
    tail = 0.0
    for matches in range(hashes + 1):
        # P(Beta(m + 1, n - m + 1) >= t) is P(Binomial(n + 1, t) <= m).
        tail += (math.comb(hashes + 1, matches) * similarity ** matches
                 * (1 - similarity) ** (hashes + 1 - matches))
        if tail >= miss:
            return matches
    return hashes


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union, exactly."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_bucket(nodes: list[int], groups: list[int], signature: np.ndarray, sets: list[np.ndarray],
                percent: int, least: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that join the groups of a bucket: every similar pair ends in one group.

    Members are taken in order of how often they hold the bucket's most frequent
    hash, so the text that the others were copied from tends to come first."""
    _, group = np.unique(groups, return_inverse=True)
    links, rest = [], np.ones(len(nodes), bool)
    order = range(len(nodes))
    if len(nodes) > 4:
        ranked = np.sort(signature, axis=0)
        middle = ranked[len(nodes) // 2]
        order = np.argsort(-(signature == middle).sum(axis=1), kind="stable")
    for p in order:
        rest[p] = False
        near = np.flatnonzero(rest & (group != group[p]))
        matches = np.zeros(len(near), np.int64)
        done = 0
        for upto, fewest in least:
            if not len(near):
                break
            matches += (signature[near, done:upto] == signature[p, done:upto]).sum(axis=1)
            stay = matches >= fewest
            near, matches, done = near[stay], matches[stay], upto
        for q in near[np.argsort(-matches, kind="stable")]:
            if group[q] != group[p] and similar(sets[p], sets[q], percent):
                links.append((nodes[p], nodes[q]))
                group[group == group[q]] = group[p]
        if (group == group[0]).all():
            break
    return links


def _links(members: DataFrame, percent: int, size: int) -> DataFrame:
    """(a, b) for ``members(bucket, part, node, component, signature, shingles)``."""
    least = [(n, least_matches(n, percent / 100)) for n in range(BATCH_HASHES, size + 1, BATCH_HASHES)]

    def work(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        return link_bucket([r[2] for r in rows], [r[3] for r in rows],
                           np.frombuffer(b"".join(r[4] for r in rows), np.uint32).reshape(len(rows), size),
                           [np.frombuffer(r[5], np.uint64) for r in rows], percent, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            links = []
            for values in zip(*[column.to_pylist() for column in batch.columns]):
                if waiting and waiting[0][:2] != values[:2]:
                    links += work(waiting)
                    waiting = []
                waiting.append(values)
            yield _pairs(links)
        yield _pairs(work(waiting))

    return (members.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .select("bucket", "part", "node", "component", "signature", "shingles")
            .mapInArrow(run, "a long, b long"))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(a) for a, _ in links], pa.int64()),
                                       pa.array([int(b) for _, b in links], pa.int64())], ["a", "b"])


def find_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                percent: int = SIMILARITY) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of five-word shingles (A-Z lowered) share at
    least ``percent`` of their union; a text of fewer words is one shingle.  The
    component is named by the smallest id in it, and that document is kept.  A NULL
    or wordless text has no shingles and is linked with nothing.  Each row is a
    document: rows repeating an id are linked by their texts only, and all rows with
    the component's id are kept.  NULL ids name a component only if it has no other.
    """
    shape = band_shape(percent)
    size = math.prod(shape)
    given = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.col(text)).alias("text_key"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    scanned = written(_scan(given, shape).withColumn("row", F.monotonically_increasing_id()), "signatures")

    classes = written(scanned.where(F.col("n_shingles") > 0).groupBy("set1", "set2")
                      .agg(F.min(F.struct("row", "text_key")).alias("least"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
                      .select("set1", "set2", F.col("least.row").alias("node"),
                              F.col("least.text_key").alias("text_key"), "n_shingles", "bands"), "classes")
    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    band = F.pmod("bucket", F.lit(BAND_NUMBERS))
    shared = (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"),
                                            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("they"))
              .where(F.col("n") > 1))
    shared = written(shared.groupBy("n", "who", "they").agg(F.min_by("bucket", F.struct(band, "bucket")).alias("shared_bucket"))
                     .select("shared_bucket"), "shared-buckets")
    members = written(buckets.join(shared, F.col("bucket") == F.col("shared_bucket"))
                      .select("bucket", "node", "n_shingles"), "buckets")

    # Full sets are made again from the texts, for members of shared buckets only.
    met = members.select(F.col("node").alias("met")).distinct().join(classes, F.col("met") == F.col("node"))
    marked = sketch.mark_members(given, F.col("text_key"), sketch.bitmap(met, "text_key"), "met")
    sets = written(_full_sets(marked.where("met").select("text"), size)
                   .join(met.select(F.col("set1").alias("s1"), F.col("set2").alias("s2"), "node"),
                         (F.col("set1") == F.col("s1")) & (F.col("set2") == F.col("s2")))
                   .select(F.col("node").alias("set_node"), "signature", "shingles")
                   .dropDuplicates(["set_node"]), "shingle-sets")

    links, labels = None, None
    for first, last in zip(ROUNDS, (*ROUNDS[1:], shape[0])):
        rows = members.where((band >= first) & (band < last))
        if labels is None:
            rows = rows.withColumn("component", F.col("node"))
        else:
            rows = (rows.join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left")
                    .select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component")))
        rows = written(rows, "round")
        size_of = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
        mixed = written(rows.groupBy("bucket").agg(F.ceil(size_of).alias("blocks"), F.min("component").alias("low"),
                                                   F.max("component").alias("high"))
                        .where(F.col("low") < F.col("high"))
                        .select(F.col("bucket").alias("mixed_bucket"), "blocks"), "mixed-buckets")
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                            lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
        work = (rows.join(mixed, F.col("bucket") == F.col("mixed_bucket"))
                .select("bucket", "node", "component", F.explode(parts).alias("part"))
                .join(sets, F.col("node") == F.col("set_node")))
        found = written(_links(work, percent, size), "near-links")
        links = found if links is None else links.unionByName(found)
        labels = components(links)

    named = (scanned.join(classes.select(F.col("set1").alias("s1"), F.col("set2").alias("s2"), "node"),
                          (F.col("set1") == F.col("s1")) & (F.col("set2") == F.col("s2"))
                          & (F.col("n_shingles") > 0), "left")
             .join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left")
             .select("id", "n_shingles", F.coalesce("component", "node", "row").alias("component")))
    named = written(named, "near-groups")
    least = written(named.groupBy("component").agg(F.min("id").alias("component_id"))
                    .withColumnRenamed("component", "named"), "group-names")
    return (named.join(least, F.col("component") == F.col("named"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))

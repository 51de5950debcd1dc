"""The trie of conversations: what they share from their first turn on.

Conversations are cut at half depth.  Those with the same first half are one node there,
named by the smallest conversation in it; the first halves make up an upper trie, and
below each named cut hangs a forest of second halves.  Both are tries of half the depth,
and all of one depth are worked on together: depth 4 is named first, say, then 2 and 6,
then 1, 3, 5 and 7.  Each step is a join and an aggregate over stretches of turns, so its
size halves as the depth doubles, whatever the length of a conversation.

A cut that only one conversation reaches has no forest: the rest of that conversation is
a chain.  Totals travel the other way: small tries are summed first, then each forest's
totals are grafted onto the nodes above its cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()
# Conversation numbers whose list is put together at once.
LIST_RANGE = 100_000


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with the ``place`` of each turn, from 0, in its
    conversation.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text; NULL roles
    and texts become empty.  Turns are dealt out in ranges of that order, so that several
    tasks share a long conversation; what a task adds to the numbers of the next is one
    row for each task."""
    order = ["conv_id", "turn", "role", "text"]
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0).to_numpy()
            at = np.arange(len(conv))
            new = np.ones(len(conv), bool)
            new[1:] = conv[1:] != conv[:-1]
            new[0] = conv[0] != last
            begin = np.maximum.accumulate(np.where(new, at, -1))
            place = np.where(begin < 0, at + seen, at - begin)
            last, seen = conv[-1], int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())],
                                             [*batch.schema.names, "place"])

    kind = given.schema["turn"].dataType.simpleString()
    dealt = given.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    numbered = written(dealt.mapInArrow(run, f"conv_id long, turn {kind}, role string, text string, task int, "
                                             "place long"), "numbered-turns")
    # Only the last conversation of a task can go on in the next one.
    final = numbered.groupBy("task").agg(F.max(F.struct("conv_id", "place")).alias("last")).select(
        "task", "last.conv_id", F.col("last.place") + 1)
    carried, open_conv, had = [], None, 0
    for task, conv, count in sorted(final.collect()):
        if open_conv is not None:
            carried.append((task, open_conv, had))
        open_conv, had = conv, count + (had if conv == open_conv else 0)
    before = turns.sparkSession.createDataFrame(carried, "later int, open_conv long, had long")
    return (numbered.join(F.broadcast(before), (F.col("task") == F.col("later")) & (F.col("conv_id") == F.col("open_conv")),
                          "left")
            .select("conv_id", "turn", "role", "text", (F.col("place") + F.coalesce("had", F.lit(0))).alias("place")))


def _stretches(turns: DataFrame, depth: int) -> list[DataFrame]:
    """For each level k, stretches of 2**k turns: (conv_id, part, h1, h2, turns).

    A turn's hashes hold its place, so those of a stretch can be merged in any order."""
    levels = [written(turns.select("conv_id", F.col("place").alias("part"), "h1", "h2",
                                   F.lit(1).cast("long").alias("turns")), "stretches")]
    while 1 << len(levels) <= depth:
        merged = levels[-1].groupBy("conv_id", F.shiftright("part", 1).alias("part")).agg(
            F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("turns").alias("turns"))
        levels.append(written(merged.where(F.col("turns") == 1 << len(levels)), "stretches"))
    return levels


def _shared_names(everyone: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(conv_id, depth, name) for every conversation and depth at which another one has the
    same turns up to there; ``name`` is the smallest conversation among them."""
    root = everyone.agg(F.min("conv_id")).first()[0]
    named = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).alias("name"))
    for k in reversed(range(len(levels))):
        # Cuts half-way between the depths named so far.
        start = named.select(F.col("conv_id").alias("of"), F.col("depth").alias("above"), F.col("name").alias("below"))
        reach = (levels[k].where(F.col("part") % 2 == 0)
                 .join(start, (F.col("conv_id") == F.col("of")) & (F.shiftright("above", k) == F.col("part")))
                 .select("conv_id", "above", "below", "h1", "h2"))
        reach = written(reach, "cuts")
        cuts = written(reach.groupBy("above", "below", "h1", "h2")
                       .agg(F.min("conv_id").alias("name"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                       .select(*[F.col(c).alias(f"c_{c}") for c in ("above", "below", "h1", "h2")], "name"), "cut-names")
        same = [F.col(c) == F.col(f"c_{c}") for c in ("above", "below", "h1", "h2")]
        found = reach.join(cuts, same).select("conv_id", (F.col("above") + (1 << k)).alias("depth"), "name")
        named = written(named.unionByName(found), "names")
    return named


def _grafted(nodes: DataFrame, names: DataFrame, deepest: int) -> DataFrame:
    """``nodes(name, depth, leaves, saved)`` with both summed over each node's subtree.

    ``names`` gives the nodes that a conversation passes through."""
    path = names.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), F.col("name").alias("onto"))
    totals = nodes
    for k in range(deepest.bit_length()):
        # The roots of lower forests stand right below the cut; all above it, up to the
        # previous cut, gain their totals.
        roots = totals.where(F.col("depth") % (2 << k) == 1 << k)
        gains = (roots.join(path, (F.col("name") == F.col("of")) & (F.shiftright("at", k) == F.shiftright("depth", k) - 1))
                 .select(F.col("onto").alias("name"), F.col("at").alias("depth"), "leaves", "saved"))
        totals = written(totals.unionByName(gains).groupBy("name", "depth").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "totals")
    return totals


def _end_lists(ends: DataFrame) -> DataFrame:
    """(e_name, e_depth, ends_sha256) of ``ends(name, depth, conv_id)``.

    Lists are put together over ranges of numbers, which bounds each, and a node's lists
    are hashed as a stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, depth, text in zip(*[batch.column(k).to_pylist() for k in (0, 1, 3)]):
                if node == (name, depth):
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (name, depth), hashlib.sha256(text.encode())
            yield rows_of(done)
        yield rows_of([(*node, digest.hexdigest())] if node else [])

    def rows_of(rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
            ["e_name", "e_depth", "ends_sha256"])

    lists = (ends.groupBy("name", "depth", (F.col("conv_id") - F.pmod("conv_id", F.lit(LIST_RANGE))).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (lists.repartition("name", "depth").sortWithinPartitions("name", "depth", "range")
            .mapInArrow(run, "e_name long, e_depth long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    A node stands for conversations whose first ``depth`` turns have the same roles and
    texts; the root, at depth 0, for all.  ``conv_id`` is the smallest of these
    conversations and names the node together with ``depth``; ``parent_conv_id`` names the
    node above (NULL for the root).  ``n_convs`` counts the node's conversations,
    ``n_children`` the nodes right below, ``n_leaves`` the childless nodes in its subtree,
    itself included.  ``saved_tokens`` adds up, over the subtree, the words of a node's
    last turn for every conversation but the first: what is saved by storing shared turns
    once.  ``ends_sha256`` is the SHA-256 of the ids of the conversations that end at the
    node, in numerical order and joined by commas.

    ``conversations(conv_id)`` may add conversations without turns, which end at the root.
    Turns are ordered by ``turn``, NULL first, and equal ones by role and text; a repeated
    row is a turn of its own.  NULL roles and texts count as empty; rows without a
    ``conv_id`` belong to no conversation and are left out.  No conversation, no node.
    """
    spark = turns.sparkSession
    present = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"),
                                                               "turn", "role", "text")
    numbered = number_turns(present)
    content = [F.length("role"), F.col("role"), F.col("text")]
    keys = written(numbered.select(
        "conv_id", "place", F.xxhash64("place", *content).alias("h1"), F.xxhash64(*content, "place", F.lit(1)).alias("h2"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turn-keys")
    lengths = keys.groupBy("conv_id").agg(F.count(F.lit(1)).alias("length"))
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionByName(silent).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = written(lengths, "conversations")
    n_all, longest = lengths.agg(F.count(F.lit(1)), F.max("length")).first()
    if not n_all:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    names = _shared_names(lengths, _stretches(keys, longest))

    # Where each conversation leaves the shared part, and at which node.
    left = written(names.groupBy("conv_id").agg(F.max(F.struct("depth", "name")).alias("last"))
                   .select(F.col("conv_id").alias("of"), F.col("last.depth").alias("leaves_at"),
                           F.col("last.name").alias("leaves_from"))
                   .join(lengths, F.col("of") == F.col("conv_id")).drop("conv_id"), "branches")

    # A conversation's own turns below that are a chain with one leaf.
    alone = F.col("depth") < F.col("length")
    chains = (keys.withColumn("depth", F.col("place") + 1).join(left, F.col("conv_id") == F.col("of"))
              .where(F.col("depth") > F.col("leaves_at"))
              .select("conv_id", "depth",
                      F.when(F.col("depth") - 1 == F.col("leaves_at"), F.col("leaves_from"))
                      .otherwise(F.col("conv_id")).alias("parent_conv_id"),
                      F.lit(1).cast("long").alias("n_convs"), F.when(alone, 1).otherwise(0).cast("long").alias("n_children"),
                      F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                      F.when(alone, F.lit(NO_ENDS)).otherwise(F.sha2(F.col("conv_id").cast("string"), 256))
                      .alias("ends_sha256")))

    # Shared nodes: members, the node above, and the words of the last turn.
    members = names.groupBy("name", "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    own = names.select("conv_id", "depth", "name")
    above = (own.select("conv_id", "depth", F.when(F.col("name") == F.col("conv_id"), True).alias("is_node"),
                        F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("words"))
             .unionByName(own.select("conv_id", (F.col("depth") + 1).alias("depth"), F.lit(None).cast("boolean").alias("is_node"),
                                     F.col("name").alias("parent"), F.lit(None).cast("long").alias("words")))
             .unionByName(keys.select("conv_id", (F.col("place") + 1).alias("depth"), F.lit(None).cast("boolean").alias("is_node"),
                                      F.lit(None).cast("long").alias("parent"), "words"))
             .groupBy("conv_id", "depth").agg(F.max("is_node").alias("is_node"), F.max("parent").alias("parent"),
                                              F.max("words").alias("words"))
             .where("is_node").select(F.col("conv_id").alias("a_name"), F.col("depth").alias("a_depth"), "parent", "words"))
    shared = written(members.join(above, (F.col("name") == F.col("a_name")) & (F.col("depth") == F.col("a_depth")))
                     .select("name", "depth", "parent", "n_convs",
                             ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved")), "shared-nodes")
    branches = left.where(F.col("length") > F.col("leaves_at")).groupBy(
        F.col("leaves_from").alias("name"), F.col("leaves_at").alias("depth")).agg(
        F.count(F.lit(1)).alias("chains"), F.lit(0).cast("long").alias("nodes"))
    below = shared.where(F.col("depth") > 0).groupBy(F.col("parent").alias("name"), (F.col("depth") - 1).alias("depth")).agg(
        F.lit(0).cast("long").alias("chains"), F.count(F.lit(1)).alias("nodes"))
    children = (branches.unionByName(below).groupBy("name", "depth")
                .agg(F.sum("chains").alias("chains"), F.sum("nodes").alias("nodes"))
                .select(F.col("name").alias("c_name"), F.col("depth").alias("c_depth"), "chains", "nodes"))
    shared = written(shared.join(children, (F.col("name") == F.col("c_name")) & (F.col("depth") == F.col("c_depth")), "left")
                     .select("name", "depth", "parent", "n_convs", "saved", F.coalesce("chains", F.lit(0)).alias("chains"),
                             F.coalesce(F.col("chains") + F.col("nodes"), F.lit(0)).alias("n_children")), "shared-nodes")
    deepest = shared.agg(F.max("depth")).first()[0]
    totals = _grafted(shared.select("name", "depth", F.when(F.col("n_children") == 0, 1).otherwise(F.col("chains")).alias("leaves"),
                                    "saved"), names, deepest)
    totals = totals.select(F.col("name").alias("t_name"), F.col("depth").alias("t_depth"), "leaves", F.col("saved").alias("all_saved"))
    ends = _end_lists(left.where(F.col("length") == F.col("leaves_at"))
                      .select(F.col("leaves_from").alias("name"), F.col("leaves_at").alias("depth"), F.col("of").alias("conv_id")))
    trunk = (shared.join(totals, (F.col("name") == F.col("t_name")) & (F.col("depth") == F.col("t_depth")))
             .join(ends, (F.col("name") == F.col("e_name")) & (F.col("depth") == F.col("e_depth")), "left")
             .select(F.col("name").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                     F.col("leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"),
                     F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
    return trunk.unionByName(chains)

"""Removal of lines that repeat across documents, over levelled sorted runs.

The runs hold every long line once, by hash, with the number of documents that held it
in the batch where it came first, and their largest id.  Each new batch of documents is
merge-joined with the runs: its lines that the runs lack become a run of their own, and
those that the runs hold are set aside as seen again.  When a level holds ``fanout``
runs, they are compacted into one sorted run of the next level, so a store fed by many
batches keeps few runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ratefold.llm.store import written

BLANK = b" \t\n\v\f\r"
MIN_CHARS = 40
MIN_DOCS = 5
FANOUT = 4
BATCHES = 5


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer blanks and with A-Z lowered; None if it has
    fewer than ``min_chars`` code points."""
    key = line.strip(BLANK)
    if len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, line_hash): the distinct long lines of each row of ``docs(id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                found = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")}
                found.discard(None)
                rows += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(keys, pa.binary())],
                ["id", "line_hash"])

    return docs.select("id", "text").mapInArrow(
        run, StructType([docs.schema["id"], StructField("line_hash", BinaryType())]))


class LineRuns:
    """Levelled runs (line_hash, docs, last_id) of the lines of all batches so far."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.seen_again: list[DataFrame] = []

    def _known(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add one batch of ``long_lines``; compact levels that are full."""
        batch = lines.groupBy("line_hash").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last_id"))
        known = self._known()
        if known:
            held = reduce(DataFrame.unionByName, known).select(F.col("line_hash").alias("run_hash"))
            batch = (batch.join(held.hint("merge"), F.col("line_hash") == F.col("run_hash"), "left")
                     .select("line_hash", "docs", "last_id", F.col("run_hash").isNotNull().alias("again")))
        else:
            batch = batch.withColumn("again", F.lit(False))
        batch = _sorted_run(batch)
        self.seen_again.append(batch.where("again").drop("again"))
        self.levels[0].append(batch.where("not again").drop("again"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            run = _sorted_run(reduce(DataFrame.unionByName, self.levels[level]).repartition("line_hash"))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)

    def repeated(self, min_docs: int) -> DataFrame:
        """The lines that at least ``min_docs`` documents hold."""
        again = (reduce(DataFrame.unionByName, self.seen_again).groupBy(F.col("line_hash").alias("again_hash"))
                 .agg(F.sum("docs").alias("again_docs"), F.max("last_id").alias("again_id")))
        first = reduce(DataFrame.unionByName, self._known())
        return (first.join(again, F.col("line_hash") == F.col("again_hash"), "left")
                .select("line_hash", (F.col("docs") + F.coalesce("again_docs", F.lit(0))).alias("docs"),
                        F.greatest("last_id", "again_id").alias("last_id"))
                .where(F.col("docs") >= min_docs))

    def repeats_in(self, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """The rows of ``lines`` to drop: repeated, and held by a larger id too."""
        runs = written(self.repeated(min_docs).select(F.col("line_hash").alias("run_hash"), "last_id"),
                       "repeated-lines")
        return (lines.join(runs, (F.col("line_hash") == F.col("run_hash"))
                           & ~F.col("id").eqNullSafe(F.col("last_id")))
                .select("id", "line_hash"))


def _sorted_run(lines: DataFrame) -> DataFrame:
    return written(lines.sortWithinPartitions("line_hash"), "line-run")


def without_lines(docs: DataFrame, drops: DataFrame, id_column: str = "doc_id",
                  text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines in ``drops(id, line_hash)``, plus ``n_lines``
    (before) and ``n_dropped``."""
    per_id = (drops.select(F.col("id").alias("_drop_id"), "line_hash").groupBy("_drop_id")
              .agg(F.collect_set("line_hash").alias("_drop")))
    plain = docs.drop("n_lines", "n_dropped")
    at = plain.columns.index(text)
    joined = (plain.join(per_id, F.col(id_column).eqNullSafe(F.col("_drop_id")), "left")
              .select(*[plain[c] for c in plain.columns], "_drop"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text_value, drop in zip(batch.column(at).cast(pa.large_binary()),
                                        batch.column(batch.num_columns - 1)):
                value, gone = text_value.as_py(), drop.as_py()
                totals.append((value or b"").count(b"\n") + 1)
                dropped.append(0)
                if gone:
                    gone, lines = set(gone), value.split(b"\n")
                    left = [line for line in lines if line_key(line, min_chars) not in gone]
                    dropped[-1] = len(lines) - len(left)
                    value = b"\n".join(left)
                texts.append(value)
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(columns[at].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    schema = StructType([*plain.schema.fields, StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    return joined.mapInArrow(run, schema)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` without lines of ``min_chars`` or more code points that at least
    ``min_docs`` documents hold, but for the document with the largest id.

    Lines are compared without outer blanks and with A-Z lowered.  ``n_lines`` and
    ``n_dropped`` are added (replaced if present).  Each row counts as a document;
    rows that share the largest id all keep the line, and a NULL id is never the
    largest while another holds the line.  A NULL text stays NULL and counts as one
    empty line.  An empty table gives an empty result.
    """
    lines = written(long_lines(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                               min_chars), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    return without_lines(docs, runs.repeats_in(lines, min_docs), id_column, text, min_chars)

"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words, a window into shingles of a few
words.  A document can hold a window only where all the window's shingles follow
each other, so one scan keeps just the stretches of a document whose shingles may
all belong to the benchmark (a bitmap of fixed size tells), long enough for a
window.  Equal stretches are matched once.  There, shingles are counted over all
documents; each window is joined through its rarest shingle only, which has to be
present, and a window with an absent shingle drops out.  The shingle's place gives
the window's start and bounds are checked.  Only then does a stretch's text come in, once
for all its candidates, and the words are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import sketch
from ratefold.llm.store import written
from ratefold.llm.textbytes import column_bytes, lower_table, run_hashes, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Shingles of one stretch that are returned together.
SHINGLE_ROWS = 10_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_BYTES = lower_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def words_of(text: bytes | None) -> list[str]:
    """The words of a text: runs of digits, letters and non-ASCII, A-Z lowered."""
    return [w.decode("utf-8", "replace") for w in WORD.findall((text or b"").lower())]


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(item_id, n, words, gram_hashes): the distinct windows of each item."""
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, texts, hashes = [], [], [], []
            for row, value in enumerate(batch.column(1).cast(pa.large_binary())):
                words = words_of(value.as_py())
                n = min(window, len(words))
                for joined in {" ".join(words[k:k + n]) for k in range(len(words) - n + 1 if n else 0)}:
                    data = np.frombuffer(joined.encode(), np.uint8)
                    found, ends = word_hashes(data, np.array([0, len(data)]), WORD_BYTES)
                    grams, whole = run_hashes(found, ends, min(SHINGLE_WORDS, n))
                    rows.append(row)
                    lengths.append(n)
                    texts.append(joined)
                    hashes.append(grams[whole].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(lengths, pa.int32()),
                 pa.array(texts, pa.string()), pa.array(hashes, pa.list_(pa.int64()))],
                ["item_id", "n", "words", "gram_hashes"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(run, f"item_id {kind}, n int, words string, gram_hashes array<long>")


def stretches(possible: np.ndarray, least: int, size: int) -> np.ndarray:
    """Mask of words inside runs of at least ``least`` possible shingles."""
    run = np.concatenate([[0], np.cumsum(possible)])
    starts = np.flatnonzero(run[least:] - run[:-least] == least)
    edge = np.zeros(len(possible) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + least + size - 1, len(possible)), -1)
    return np.cumsum(edge[:-1]) > 0


def scan_documents(docs: DataFrame, bits: np.ndarray, fewest: dict[int, int]) -> DataFrame:
    """(id, n_words, stretches) of each row of ``docs(id, text)``.

    ``fewest`` maps a shingle length to the fewest shingles of such a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = column_bytes(batch.column(1))
            words, offsets = word_hashes(data, ends, WORD_BYTES)
            inside = np.zeros(len(words), bool)
            for size, least in fewest.items():
                hashes, whole = run_hashes(words, offsets, size)
                inside |= stretches(sketch.may_hold(bits, hashes) & whole, least, size)
            found = [[] for _ in range(batch.num_rows)]
            for row in np.unique(np.searchsorted(offsets, np.flatnonzero(inside), "right") - 1):
                text = words_of(data[ends[row]:ends[row + 1]].tobytes())
                mask = np.concatenate([[False], inside[offsets[row]:offsets[row + 1]], [False]])
                turns = np.flatnonzero(mask[1:] != mask[:-1])
                found[row] = [" ".join(text[a:b]) for a, b in zip(turns[::2], turns[1::2])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(found, pa.list_(pa.string()))], ["id", "n_words", "stretches"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_words long, stretches array<string>")


def _with_shingles(df: DataFrame, words: str, sizes: list[int]) -> DataFrame:
    """A row (shingle, place) for every shingle of the ``words`` of each row."""
    split = F.split(F.col(words), " ")

    def shingles(size: int):
        def one(at):
            return F.struct(F.array_join(F.slice(split, at + 1, size), " ").alias("shingle"), at.alias("place"))
        return F.when(F.size(split) >= size, F.transform(F.sequence(F.lit(0), F.size(split) - size), one))

    lists = [shingles(size) for size in sizes]
    return df.select("*", F.explode(F.flatten(F.array_compact(F.array(*lists)))).alias("_s")).select(
        *df.columns, "_s.shingle", "_s.place")


def stretch_shingles(distinct: DataFrame, sizes: list[int]) -> DataFrame:
    """(number, length, copies, shingle, place) for the shingles of
    ``distinct(number, copies, stretch)``, without the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, copies, text in zip(*[column.to_pylist() for column in batch.columns]):
                words = text.split(" ")
                for size in sizes:
                    for first in range(0, len(words) - size + 1, SHINGLE_ROWS):
                        places = range(first, min(first + SHINGLE_ROWS, len(words) - size + 1))
                        n = len(places)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([number] * n, pa.int64()), pa.array([len(words)] * n, pa.int32()),
                             pa.array([copies] * n, pa.int64()),
                             pa.array([" ".join(words[k:k + size]) for k in places], pa.string()),
                             pa.array(places, pa.int32())], ["number", "length", "copies", "shingle", "place"])

    return (distinct.select("number", "copies", "stretch")
            .mapInArrow(run, "number long, length int, copies long, shingle string, place int"))


def confirmed(candidates: DataFrame, items_type: str) -> DataFrame:
    """(found_in, hit, items) of ``candidates(number, stretch, windows)``: the words of each
    stretch that lie in a window, and whose.  ``windows`` lists start, words and items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items = [], []
            for text, windows in zip(batch.column(1), batch.column(2)):
                words, hit, found = text.as_py().split(" "), set(), set()
                for window in windows.as_py():
                    start, wanted = window["start"], window["words"].split(" ")
                    if words[start:start + len(wanted)] == wanted:
                        hit.update(range(start, start + len(wanted)))
                        found.update(window["items"])
                hits.append(len(hit))
                items.append(list(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hits, pa.int64()),
                 pa.array(items, batch.column(2).type.value_type.field("items").type)], ["found_in", "hit", "items"])

    return (candidates.select("number", "stretch", "windows")
            .mapInArrow(run, f"found_in long, hit long, items {items_type}").where(F.col("hit") > 0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items``, ``contaminated``.

    A word is hit if it lies in any occurrence of ``window`` consecutive words of an
    item; an item with fewer words is one window.  ``items`` holds the ids of items
    with such windows (a NULL id hits but is not listed).  NULL and wordless texts
    hold nothing, on either side; each row is a document of its own, also where ids
    repeat.  Empty tables give no rows, or rows without hits.
    """
    windows = written(item_windows(benchmark, item_id, item_text, window), "item-windows")
    hashes = windows.select(F.explode("gram_hashes").alias("hash"))
    bits = sketch.to_array(sketch.bitmap(hashes, "hash"))
    size = F.least("n", F.lit(SHINGLE_WORDS))
    fewest = {r["size"]: r["n"] - r["size"] + 1 for r in
              windows.groupBy(size.alias("size")).agg(F.min("n").alias("n")).collect()}

    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    scanned = written(scan_documents(given, bits, fewest)
                      .withColumn("row", F.monotonically_increasing_id()), "scanned")
    held = scanned.select("row", F.explode("stretches").alias("stretch"))
    distinct = written(held.groupBy("stretch").agg(F.count(F.lit(1)).alias("copies"))
                       .withColumn("number", F.monotonically_increasing_id()), "stretches")

    sizes = sorted(fewest) or [SHINGLE_WORDS]
    places = written(stretch_shingles(distinct, sizes), "stretch-shingles")
    rarity = places.groupBy("shingle").agg(F.sum("copies").alias("seen"))
    wanted = windows.groupBy("words", "n").agg(F.collect_set("item_id").alias("items"))
    rarest = (_with_shingles(wanted, "words", sizes)
              .where(F.size(F.split("shingle", " ")) == size)
              .join(rarity, "shingle", "left").groupBy("words", "n")
              .agg(F.first("items").alias("items"),
                   F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"),
                                  F.col("place").alias("offset"), "shingle")).alias("rare"))
              .where(F.col("rare.seen") > 0)
              .select("words", "n", "items", "rare.offset", F.col("rare.shingle").alias("rare")))

    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("n") <= F.col("length"))
    # A stretch has at most one window of a length at each place, so its list is no longer
    # than the stretch itself, but for shingles shared by several windows.
    candidates = (places.join(rarest, F.col("shingle") == F.col("rare")).where(fits)
                  .groupBy(F.col("number").alias("found_in"))
                  .agg(F.collect_list(F.struct(start.alias("start"), "words", "items")).alias("windows")))
    by_stretch = written(
        confirmed(distinct.join(candidates, F.col("number") == F.col("found_in")),
                  rarest.schema["items"].dataType.simpleString())
        .join(distinct.select("number", F.col("stretch").alias("leaked")), F.col("found_in") == F.col("number"))
        .select("leaked", "hit", "items"), "stretch-hits")
    by_row = (held.join(by_stretch, F.col("stretch") == F.col("leaked")).groupBy("row")
              .agg(F.sum("hit").alias("n_hit"), F.flatten(F.collect_set("items")).alias("items"))
              .withColumnRenamed("row", "hit_row"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    nothing = F.array().cast(by_row.schema["items"].dataType)
    return (scanned.join(by_row, F.col("row") == F.col("hit_row"), "left")
            .select(F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"),
                    F.array_distinct(F.coalesce("items", nothing)).alias("items"),
                    (n_hit > 0).alias("contaminated")))

"""Removal of repeated passages, byte by byte, with suffix arrays.

Every 100-byte string is filed under the smallest hash among the short grams in it,
its anchor, so equal strings have the same anchor wherever they stand.  Strings
whose anchor occurs once are not repeated.  What is left is cut into segments, one
per anchor occurrence.  A segment equal to an earlier one is repeated as a whole; the
different segments of an anchor meet in a shard.

Most of these share no more than the anchor.  A 100-byte string holds the anchor and at
least 38 bytes on one side of it; segments whose bytes on both sides are their own are
left out.  The text of a shard's other segments gets a suffix array by Larsson and Sadakane's refinement: suffixes are
sorted by their first bytes, and only groups still equal are sorted again, by the rank
of the suffix that follows.  Kasai's algorithm gives the common prefixes of
neighbours; a run of neighbours sharing 100 bytes is one repeated string.  An anchor
with too much text for one array gets several, whose sorted strings are merged by
binary search.  An anchor with more segments than one task should hold, as around a very
common line, is not gathered at all: its strings are hashed and aggregated by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import sketch
from ratefold.llm.store import written
from ratefold.llm.textbytes import PIECE, column_bytes, mix, prefix_sums, row_groups, slice_hash

LENGTH = 100
GRAM = 24
# Bitmaps of repeated anchors and of first segments: 67 million bits each.  Fuller ones
# send more segments to be compared; raise this for corpora of many terabytes.
ANCHOR_SLOTS = 1 << 20
PLACE_FACTOR = 2654435761
SHARD_BYTES = 1 << 18
# Segments of one anchor that one task compares.
ANCHOR_SEGMENTS = 2_000
# Every string reaches at least this far beyond its anchor on one side.
SIDE = (LENGTH - GRAM) // 2
# Strings around very common anchors are narrowed down in ranges of so many places.
RANGES = (39, 10, 3)
# Segments whose strings are hashed together.
HASHED_ROWS = 2_000
# Texts that are cut and returned together.
CUT_ROWS = 500


# -- suffix arrays -----------------------------------------------------------

def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that start there."""
    n = len(text)
    # Seven bytes, each plus 1, in one number; 0 stands for the end of the text.
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + padded[k:k + n]
    order = np.argsort(key, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    rank = np.empty(n + 1, np.int64)  # a suffix's rank is where its group begins
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    sorted_to = 7
    while True:
        alone = fresh & np.append(fresh[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        at = order[places]
        following = rank[np.minimum(at + sorted_to, n)]
        group = rank[at]
        moved = np.argsort(group * np.int64(n + 2) + following + 1, kind="stable")
        at, group, following = at[moved], group[moved], following[moved]
        order[places] = at
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        fresh[places] = new
        rank[at] = np.maximum.accumulate(np.where(new, places, 0))
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int = LENGTH, lane: int = 8) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one sorted before it.

    Kasai's algorithm in text order: the next position shares at least one byte less
    than the last.  It runs on many stretches of ``lane`` positions side by side."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    words = np.zeros(n + most + 8, np.uint64)
    for k in range(8):
        words |= padded[k:k + len(words)].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    starts = np.arange(0, n, lane)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(lane, n)):
        at = starts + step
        if at[-1] >= n:
            at, length = at[:-1], length[:-1]
            starts = starts[:-1]
        other = before[at]
        length = np.maximum(length - 1, 0)
        length[other < 0] = 0
        open_ = np.flatnonzero((other >= 0) & (length < most))
        while len(open_):
            i, j, so_far = at[open_], other[open_], length[open_]
            differ = words[i + so_far] ^ words[j + so_far]
            low = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3).astype(np.int64)
            so_far = np.minimum(np.minimum(so_far + same, most), n - np.maximum(i, j))
            more = (same == 8) & (so_far < most) & (so_far > length[open_])
            length[open_] = so_far
            open_ = open_[more]
        shared[at] = length
    return shared[order]


def first_places(text: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the strings text[s:s+LENGTH] for s in ``starts``.

    Returns the earliest of ``places`` for each start's string, and one start for each
    different string in sorted order."""
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    group_of = np.empty(len(text), np.int64)
    group_of[order] = np.cumsum(shared < LENGTH)
    groups = group_of[starts]
    by_group = np.lexsort((places, groups))
    head = np.ones(len(starts), bool)
    head[1:] = groups[by_group][1:] != groups[by_group][:-1]
    number = np.cumsum(head) - 1
    first = np.empty(len(starts), np.int64)
    first[by_group] = places[by_group][head][number]
    return first, starts[by_group][head]


def sorted_strings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The strings at ``starts`` as one comparable array; an end mark keeps zeros."""
    rows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts]
    marked = np.concatenate([rows, np.ones((len(rows), 1), np.uint8)], axis=1)
    return np.ascontiguousarray(marked).view(f"S{LENGTH + 1}").ravel()


def merged_first_places(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """``first_places`` over several shards (text, starts, places) of one anchor."""
    done = []
    for text, starts, places in shards:
        first, heads = first_places(text, starts, places)
        strings = sorted_strings(text, heads)
        done.append([first, strings, first[np.searchsorted(starts, heads)], sorted_strings(text, starts)])
    best = [earliest.copy() for _, _, earliest, _ in done]
    for a, (_, strings, _, _) in enumerate(done):
        for b, (_, others, earliest, _) in enumerate(done):
            if a != b and len(others):
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                same = others[at] == strings
                best[a][same] = np.minimum(best[a][same], earliest[at[same]])
    return [earliest[np.searchsorted(strings, all_strings)]
            for earliest, (_, strings, _, all_strings) in zip(best, done)]


# -- anchors and segments ----------------------------------------------------

def window_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram hashes, anchor place of the string at each start, prefix sums)."""
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    at = np.arange(len(data) - GRAM + 1)
    grams = slice_hash(sums, at, at + GRAM)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    low = np.uint64((1 << 22) - 1)
    least, width, wanted = grams & ~low | at.astype(np.uint64), 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return grams, (least & low).astype(np.int64), sums


def _pieces(ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(first row, last row, from byte, to byte); a long text in overlapping pieces."""
    for first, last in row_groups(ends):
        start, end = int(ends[first]), int(ends[last])
        while end - start > 2 * PIECE:
            yield first, last, start, start + PIECE + LENGTH - 1
            start += PIECE
        yield first, last, start, end


def _anchors_of(data: np.ndarray, ends: np.ndarray):
    """For each piece: its rows' range and first byte, the usable starts, and anchors."""
    for first, last, start, end in _pieces(ends):
        if end - start < LENGTH:
            continue
        grams, anchors, sums = window_anchors(data[start:end])
        usable = np.ones(len(anchors), bool)
        for cut in np.unique(ends[first + 1:last]) - start:
            usable[max(0, cut - LENGTH + 1):max(0, cut)] = False
        starts = np.flatnonzero(usable)
        if len(starts):
            yield start, end, starts, grams, anchors[starts], sums


def _runs(*changes: np.ndarray) -> np.ndarray:
    """Where runs begin in arrays whose neighbours differ where ``changes`` says."""
    new = np.ones(len(changes[0]) + 1, bool)
    new[1:] = np.logical_or.reduce(changes)
    return np.flatnonzero(new)


def anchor_hashes(docs: DataFrame) -> DataFrame:
    """(gram) for every anchor occurrence in ``docs(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = column_bytes(batch.column(0))
            for _, _, _, grams, anchors, _ in _anchors_of(data, ends):
                found = grams[anchors[_runs(anchors[1:] != anchors[:-1])]]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    return docs.mapInArrow(run, "gram long")


def _segments_of(data: np.ndarray, ends: np.ndarray, anchor_bits: np.ndarray):
    """Segments of a batch, piece by piece: runs of neighbouring strings under one
    repeated anchor.  Yields the piece's first byte and, per segment, its row, place in
    the piece, number of strings, anchor hash, a hash of its bytes, and the anchor's place
    in it."""
    for start, _, starts, grams, anchors, sums in _anchors_of(data, ends):
        left = sketch.may_hold(anchor_bits, grams[anchors])
        starts, anchors = starts[left], anchors[left]
        if len(starts):
            row = np.searchsorted(ends, starts + start, "right") - 1
            heads = _runs(anchors[1:] != anchors[:-1], starts[1:] != starts[:-1] + 1, row[1:] != row[:-1])
            n, begin = np.diff(np.append(heads, len(starts))), starts[heads]
            yield (start, row[heads], begin, n, grams[anchors[heads]],
                   slice_hash(sums, begin, begin + n + LENGTH - 1), anchors[heads] - begin)


def segment_hashes(docs: DataFrame, anchor_bits: np.ndarray) -> DataFrame:
    """(id, tag, start, gram, segment) for each segment in ``docs(id, tag, doc_key, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = column_bytes(batch.column(3))
            for start, rows, begin, _, grams, hashes, _ in _segments_of(data, ends, anchor_bits):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array(begin + start - ends[rows], pa.int64()), pa.array(grams.view(np.int64)),
                     pa.array(hashes.view(np.int64))], ["id", "tag", "start", "gram", "segment"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, tag int, start long, gram long, segment long")


def sort_out_copies(docs: DataFrame, anchor_bits: np.ndarray, first_bits: np.ndarray) -> DataFrame:
    """(id, tag, start, n, gram, place, bytes): strings that are repeated for certain, and
    segments to compare.

    A segment that is not the first of its kind is repeated as a whole; such strings
    come as runs without ``gram``.  Segments that may be the first come with their
    bytes.  ``first_bits`` holds the places of first segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = column_bytes(batch.column(3))
            keys = batch.column(2).to_numpy().view(np.uint64)
            for start, rows, begin, n, grams, _, places in _segments_of(data, ends, anchor_bits):
                inner = begin + start - ends[rows]
                first = sketch.may_hold(first_bits, keys[rows] ^ (inner * PLACE_FACTOR).astype(np.uint64))
                copy, kept = np.flatnonzero(~first), np.flatnonzero(first)
                heads = _runs(rows[copy][1:] != rows[copy][:-1],
                              inner[copy][1:] != inner[copy][:-1] + n[copy][:-1]) if len(copy) else copy
                merged = np.add.reduceat(n[copy], heads) if len(copy) else n[:0]
                take = np.concatenate([copy[heads], kept])
                whose = pa.array(rows[take])
                begins = begin[kept] + start
                texts = [data[a:b].tobytes() for a, b in
                         zip(begins.tolist(), (begins + n[kept] + LENGTH - 1).tolist())]
                nothing = [None] * len(heads)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(whose), batch.column(1).take(whose), pa.array(inner[take], pa.int64()),
                     pa.array(np.concatenate([merged, n[kept]]), pa.int32()),
                     pa.array(nothing + grams[kept].view(np.int64).tolist(), pa.int64()),
                     pa.array(nothing + places[kept].tolist(), pa.int32()),
                     pa.array(nothing + texts, pa.binary())], ["id", "tag", "start", "n", "gram", "place", "bytes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, tag int, start long, n int, gram long, place int, bytes binary")


# -- shards ------------------------------------------------------------------

def repeated_in_shard(rows: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    """For segments (order, start, bytes) of whole anchors: which of each segment's strings
    stand earlier in another segment.  ``order`` numbers documents."""
    shards, held, size = [], [], 0
    for i, row in enumerate(rows):
        held.append(i)
        size += len(row[2])
        if size >= SHARD_BYTES or i == len(rows) - 1:
            shards.append(held)
            held, size = [], 0
    inputs, owners = [], []
    for held in shards:
        n = np.array([len(rows[i][2]) for i in held]) - LENGTH + 1
        text = np.frombuffer(b"".join(rows[i][2] for i in held), np.uint8)
        owner = np.repeat(np.arange(len(held)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = np.array([(rows[i][0] << 36) + rows[i][1] for i in held])[owner] + inner
        inputs.append((text, inner + owner * (LENGTH - 1) + np.repeat(np.cumsum(n) - n, n), place))
        owners.append((owner, inner))
    firsts = ([first_places(*inputs[0])[0]] if len(inputs) == 1 else merged_first_places(inputs))
    out = []
    for held, (_, _, place), first, (owner, inner) in zip(shards, inputs, firsts, owners):
        repeated = place > first
        cuts = np.searchsorted(owner[repeated], np.arange(len(held) + 1))
        out += [inner[repeated][a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def may_share(data: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which segments have the same bytes as another one on a side of their anchor.

    ``places`` holds each anchor's place in its segment."""
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    at, out = ends[:-1] + places, np.zeros(len(places), bool)
    for first, last, there in ((at - SIDE, at + GRAM, places >= SIDE),
                               (at, at + GRAM + SIDE, at + GRAM + SIDE <= ends[1:])):
        rows = np.flatnonzero(there)
        _, which, times = np.unique(slice_hash(sums, first[rows], last[rows]), return_inverse=True, return_counts=True)
        out[rows[times[which] > 1]] = True
    return out


def _repeats(segments: DataFrame) -> DataFrame:
    """(id, tag, start, n) of repeated strings among the different ``segments(gram, place,
    id, tag, start, bytes)`` of each anchor."""
    def work(held: pa.RecordBatch) -> list[tuple]:
        data, ends = column_bytes(held.column(5))
        some = np.flatnonzero(may_share(data, ends, held.column(1).to_numpy()))
        if not len(some):
            return []
        rows = list(zip(*[held.column(k).take(pa.array(some)).to_pylist() for k in range(2, 6)]))
        # Documents in the order of their ids; NULL first, texts of one id by tag.
        keys = [(r[0] is not None, r[0] if r[0] is not None else 0, r[1]) for r in rows]
        number = {key: n for n, key in enumerate(sorted(set(keys)))}
        found = []
        for row, inner in zip(rows, repeated_in_shard([(number[key], r[2], r[3]) for key, r in zip(keys, rows)])):
            if len(inner):
                heads = _runs(inner[1:] != inner[:-1] + 1)
                for a, n in zip(inner[heads].tolist(), np.diff(np.append(heads, len(inner))).tolist()):
                    found.append((row[0], row[1], row[2] + a, n))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kinds = None, (None, pa.int32(), pa.int64(), pa.int32())

        def found_in(rows: pa.RecordBatch) -> pa.RecordBatch:
            found = work(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], kind or rows.column(2).type) for k, kind in enumerate(kinds)],
                ["id", "tag", "start", "n"])

        for large in batches:
            for batch in (large.slice(at, ANCHOR_SEGMENTS) for at in range(0, large.num_rows, ANCHOR_SEGMENTS)):
                held = pa.concat_batches([held, batch]) if held else batch
                grams = held.column(0).to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield found_in(held.slice(0, whole))
                    held = held.slice(whole)
        if held:
            yield found_in(held)

    kind = segments.schema["id"].dataType.simpleString()
    return (segments.repartition("gram").sortWithinPartitions("gram")
            .select("gram", "place", "id", "tag", "start", "bytes")
            .mapInArrow(run, f"id {kind}, tag int, start long, n int"))


def _with_company(segments: DataFrame, width: int) -> DataFrame:
    """Those strings of ``segments(place, id, tag, start, bytes)`` that may be repeated, as
    smaller segments, for anchors with any number of them.

    Strings are told apart by how far before the anchor they start, in ranges of ``width``.
    All strings of a range share their inner bytes, and equal strings fall in the same
    range; so a range whose inner bytes are nowhere else is left out."""
    first = GRAM - LENGTH  # the string that ends with the anchor
    ranges = [(low, min(low + width - 1, 0)) for low in range(first, 1, width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(at, HASHED_ROWS) for large in batches for at in range(0, large.num_rows, HASHED_ROWS)):
            data, ends = column_bytes(batch.column(4))
            sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
            begin, end = ends[:-1], ends[1:]
            anchor = begin + batch.column(0).to_numpy()
            for low, high in ranges:
                a, b = np.maximum(anchor + low, begin), np.minimum(anchor + high + LENGTH, end)
                rows = np.flatnonzero(b - a >= LENGTH)
                texts = [data[x:y].tobytes() for x, y in zip(a[rows].tolist(), b[rows].tolist())]
                own = pa.array(rows)
                inner = slice_hash(sums, anchor[rows] + high, anchor[rows] + low + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(inner.view(np.int64)), pa.array((anchor - a)[rows], pa.int32()),
                     batch.column(1).take(own), batch.column(2).take(own),
                     pa.array(batch.column(3).to_numpy()[rows] + a[rows] - begin[rows]), pa.array(texts, pa.binary())],
                    ["inner", "place", "id", "tag", "start", "bytes"])

    kind = segments.schema["id"].dataType.simpleString()
    ranged = written(segments.select("place", "id", "tag", "start", "bytes").mapInArrow(
        run, f"inner long, place int, id {kind}, tag int, start long, bytes binary"), "string-ranges")
    known = written(ranged.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                    .select(F.col("inner").alias("known")), "known-ranges")
    return ranged.join(known, F.col("inner") == F.col("known"), "left_semi").drop("inner")


def _crowded_repeats(segments: DataFrame) -> DataFrame:
    """``_repeats`` for anchors with any number of segments, one row per string."""
    values = mix(np.arange(1, 257, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in (large.slice(at, HASHED_ROWS) for at in range(0, large.num_rows, HASHED_ROWS)):
                data, ends = column_bytes(batch.column(3))
                n = np.diff(ends) - LENGTH + 1
                owner = np.repeat(np.arange(len(n)), n)
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = ends[:-1][owner] + inner
                hashes = [slice_hash(prefix_sums(v), at, at + LENGTH).view(np.int64)
                          for v in (data.astype(np.uint64) + np.uint64(1), values[data])]
                own = pa.array(owner)
                start = batch.column(2).to_numpy()[owner] + inner
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, hashes), batch.column(0).take(own), batch.column(1).take(own), pa.array(start)],
                    ["h1", "h2", "id", "tag", "start"])

    kind = segments.schema["id"].dataType.simpleString()
    for width in RANGES:
        segments = _with_company(segments, width)
    strings = written(segments.select("id", "tag", "start", "bytes")
                      .mapInArrow(run, f"h1 long, h2 long, id {kind}, tag int, start long"), "strings")
    firsts = written(strings.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("times"),
                                                     F.min(F.struct("id", "tag", "start")).alias("first"))
                     .where(F.col("times") > 1).select(F.col("h1").alias("f1"), F.col("h2").alias("f2"), "first"),
                     "first-strings")
    return (strings.join(firsts, (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2")))
            .where(~F.struct("id", "tag", "start").eqNullSafe(F.col("first")))
            .select("id", "tag", "start", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_bytes``.

    Every byte goes that lies in a 100-byte string which also starts earlier: in a
    document with a smaller id, or earlier in the same one.  ``kept_bytes`` is binary,
    since a cut may fall inside a character.  A NULL text is empty and shorter texts
    lose nothing.  A NULL id comes before all others; rows that repeat an id are
    ordered by a hash of their text, and rows that repeat id and text are one document
    whose result each of them gets.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    given = (docs.select(F.col(id_column).alias("id"),
                         F.pmod(F.xxhash64(content), F.lit(1 << 24)).cast("int").alias("tag"), content.alias("text"))
             .select("id", "tag", F.xxhash64("id", "tag").alias("doc_key"), "text"))
    repeated = anchor_hashes(given.select("text")).groupBy("gram").count().where(F.col("count") > 1)
    anchor_bits = sketch.to_array(sketch.bitmap(repeated, "gram", ANCHOR_SLOTS), ANCHOR_SLOTS)

    firsts = (segment_hashes(given, anchor_bits).groupBy("gram", "segment")
              .agg(F.min(F.struct("id", "tag", "start")).alias("first"))
              .select(F.xxhash64("first.id", "first.tag").bitwiseXOR(F.col("first.start") * PLACE_FACTOR).alias("place")))
    first_bits = sketch.to_array(sketch.bitmap(firsts, "place", ANCHOR_SLOTS), ANCHOR_SLOTS)
    sorted_out = written(sort_out_copies(given, anchor_bits, first_bits), "segments")

    segments = sorted_out.where(F.col("gram").isNotNull())
    crowded = written(segments.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ANCHOR_SEGMENTS)
                      .select(F.col("gram").alias("crowded_gram")), "crowded-anchors")
    is_crowded = F.col("gram") == F.col("crowded_gram")
    repeats = _repeats(segments.join(crowded, is_crowded, "left_anti")).unionByName(
        _crowded_repeats(segments.join(crowded, is_crowded, "left_semi")))
    copies = sorted_out.where(F.col("gram").isNull()).select("id", "tag", "start", "n")
    spans = (repeats.unionByName(copies).groupBy("id", "tag")
             .agg(F.collect_list(F.struct("start", "n")).alias("strings"))
             .select(F.col("id").alias("s_id"), F.col("tag").alias("s_tag"), "strings"))
    joined = (given.join(spans, F.col("id").eqNullSafe(F.col("s_id")) & (F.col("tag") == F.col("s_tag")), "left")
              .select("id", "text", F.col("strings.start").alias("starts"), F.col("strings.n").alias("lengths")))
    return _cut(joined).withColumnRenamed("id", id_column)


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the strings at ``starts`` (runs of ``lengths`` strings) from each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(at, CUT_ROWS) for large in batches for at in range(0, large.num_rows, CUT_ROWS)):
            removed, spans, kept = [], [], []
            texts = batch.column(1).cast(pa.large_binary())
            for value, starts, lengths in zip(texts, batch.column(2), batch.column(3)):
                data = value.as_py()
                if not starts.is_valid:
                    removed.append(0)
                    spans.append(0)
                    kept.append(data)
                    continue
                begin = starts.values.to_numpy(zero_copy_only=False)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + lengths.values.to_numpy(zero_copy_only=False) + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_py()) for t in texts], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")

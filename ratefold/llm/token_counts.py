"""Exact token counts of whole texts, with bounded memory for huge ones.

Ordinary texts are counted in pieces cut before a space that is followed by a
visible character.  Byte-level tokenizers always begin a new word there, so the
pieces' counts add up to the text's; a piece seen before is not encoded again.

A huge text may hold no such place for a long way, so it is encoded in
overlapping chunks, with offsets.  Two neighbouring chunks are joined where both
hold the same word, with the same tokens, at the same place: from the end of that
word on, both readings see the same text from the same state, and so agree.  If
the overlap holds no such word, it is widened and encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

HUGE_CHARS = 60_000
CHUNK_CHARS = 30_000
OVERLAP_CHARS = 600
# A word that ends this close to a chunk's cut may read differently in the whole
# text (a contraction, a special string or a run of blanks continues).
GUARD_CHARS = 40
# Counts are kept for at most this many pieces of at most this many characters each, so
# that a corpus written without spaces does not fill the memory.
KNOWN_PIECES = 300_000
KNOWN_CHARS = 48
BATCH_TEXTS = 256

BREAK = re.compile(r" (?=\S)")


class Counter:
    """Counts tokens with one tokenizer; keeps the counts of pieces seen before."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str], huge: int = HUGE_CHARS) -> list[int]:
        pieces = [BREAK.split(t) if len(t) <= huge else [] for t in texts]
        wanted = {p for parts in pieces for p in parts[1:]}
        unseen = [p for p in wanted if p not in self.known]
        found = dict(zip(unseen, self._encode([" " + p for p in unseen])))
        counts = {p: found[p] if p in found else self.known[p] for p in wanted}
        heads = self._encode([parts[0] if parts else "" for parts in pieces])
        self._remember(found)
        return [head + sum(map(counts.__getitem__, parts[1:])) if parts else self.count_huge(text)
                for text, parts, head in zip(texts, pieces, heads)]

    def _remember(self, found: dict[str, int]) -> None:
        short = {p: n for p, n in found.items() if len(p) <= KNOWN_CHARS}
        if len(self.known) + len(short) > KNOWN_PIECES:
            self.known.clear()
        self.known.update(islice(short.items(), KNOWN_PIECES))

    def count_huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of ``text``, from overlapping chunks joined at common words."""
        total, start, end = 0, 0, min(chunk, len(text))
        words = self._words(text, start, end)
        joined = 0  # tokens of this chunk that the chunks before it cover
        width = overlap
        while end < len(text):
            after = max(start + 1, end - width)
            after_end = min(after + max(chunk, 2 * width), len(text))
            following = self._words(text, after, after_end)
            places = {word: n for word, n in following if word[1] <= end}
            common = next(((n, places[word]) for word, n in words
                           if after < word[0] and word[1] <= end - GUARD_CHARS
                           and n >= joined and word in places), None)
            if common is None:
                # No proven place yet: read this chunk further and overlap more.
                width *= 2
                end = min(end + width, len(text))
                words = self._words(text, start, end)
                continue
            total += common[0] - joined
            joined = common[1]
            words, start, end, width = following, after, after_end, overlap
        return total + (words[-1][1] if words else 0) - joined

    def _words(self, text: str, start: int, end: int) -> list[tuple[tuple, int]]:
        """((from, to, tokens), tokens up to its end) for each word of a chunk."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        ids, numbers, offsets = encoding.ids, encoding.word_ids, encoding.offsets
        found, first = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or numbers[i] != numbers[first]:
                found.append(((start + offsets[first][0], start + offsets[i - 1][1],
                               tuple(ids[first:i])), i))
                first = i
        return found


@lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text`` in ``column``.

    ``tokenizer_path`` names a byte-level tokenizer definition (JSON) on the
    driver; tasks get its content.  Special strings inside a text count as the
    library counts them by default; none are added.  NULL and empty texts have 0
    tokens.  Every row is counted on its own, so repeated rows and NULLs in other
    columns do not matter; a column already called ``column`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rest = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            texts, counts = batch.column(batch.num_columns - 1), []
            for at in range(0, len(texts), BATCH_TEXTS):
                counts += counter.count(texts.slice(at, BATCH_TEXTS).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64())], [*batch.schema.names[:-1], column])

    given = rest.select("*", F.coalesce(F.col(text), F.lit("")).alias("_counted_text"))
    return given.mapInArrow(run, rest.schema.add(column, "long"))

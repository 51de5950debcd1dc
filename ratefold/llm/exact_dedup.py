"""Exact duplicates by progressive refinement: length, prefix, full hash.

Only texts that share length and prefix hash with another text get a full hash.
Which ones do is passed to the second scan as a bitmap of fixed size, so no text
is ever shuffled; a bit set by chance costs one more hash and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm import sketch
from ratefold.llm.store import written

PREFIX_CHARS = 256


def squeeze_blanks(text: Column) -> Column:
    """The text with each run of blanks made one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame, content: Column, id_column: str = "doc_id",
                    carry: dict[str, Column] | None = None,
                    prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``.

    Rows are duplicates when ``content`` is equal.  The row with the smallest id
    of each group stays.  ``carry`` adds expressions over ``docs`` to the result.
    Rows that repeat the kept id with the same content are all marked kept and all
    count in ``group_size``.  A NULL id is never the smallest while another id
    exists; a group of NULL ids only has a NULL ``keep_id`` and is kept.  NULL
    content equals NULL content only.  An empty table gives no rows.
    """
    carry = carry or {}
    cut = docs.select(F.col(id_column).alias("id"), content.alias("content"),
                      *[e.alias(f"carry_{i}") for i, e in enumerate(carry.values())])
    coarse = F.xxhash64(F.length("content"), F.substring("content", 1, prefix_chars))

    # Length and prefix come from the same read of the text, so both levels are
    # counted in one aggregate.
    shared = (cut.select(coarse.alias("coarse")).groupBy("coarse").count()
              .where(F.col("count") > 1))
    marked = sketch.mark_members(cut.withColumn("coarse", coarse), F.col("coarse"),
                                 sketch.bitmap(shared, "coarse"), "refine")
    small = written(
        marked.select("id", *[f"carry_{i}" for i in range(len(carry))],
                      F.when(F.col("refine"), F.unhex(F.sha2("content", 256))).alias("full")),
        "exact-hashes")

    groups = written(small.where(F.col("full").isNotNull()).groupBy("full")
                     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).withColumnRenamed("full", "group_hash"), "exact-groups")
    keep = F.when(F.col("n").isNotNull(), F.col("first")).otherwise(F.col("id"))
    return (small.join(groups, F.col("full") == F.col("group_hash"), "left")
            .select(F.col("id").alias(id_column), keep.alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"),
                    *[F.col(f"carry_{i}").alias(name) for i, name in enumerate(carry)]))

"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder), works on everything the stage before it kept,
and returns documents with the same columns; the last returns the mix.  ``run`` writes
every stage's result to the shared store and reads it back, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm import decontaminate, language_id, line_dedup, near_dedup, source_mix
from ratefold.llm.store import read_table, written

# Documents whose shingle sets share this much of their union are near copies.
NEAR_PERCENT = 80


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of its own for each row, as ids may be NULL or repeat.
    Keys are in the order of the ids, NULL last."""
    row = F.monotonically_increasing_id()
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), row.alias("row"))
    return written(docs.withColumn("row_key", key), "numbered")


def _without(numbered: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of ``numbered`` but for the rows in ``gone(row_key)``."""
    gone = gone.select(F.col("row_key.row").alias("gone_row"))
    return numbered.join(gone, F.col("row_key.row") == F.col("gone_row"), "left_anti").drop("row_key")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language the identifier is sure enough of; it learns from
    their own labels.  Texts without a letter go."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where(~F.col("rejected")).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that several documents hold, except in the last of them."""
    left = line_dedup.drop_repeated_lines(docs)
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", size).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    numbered = _numbered(docs)
    groups = near_dedup.find_groups(numbered, "row_key", percent=NEAR_PERCENT)
    return _without(numbered, groups.where(~F.col("kept")))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    numbered = _numbered(docs)
    leaks = decontaminate.find_leaks(numbered, read_table(spark, folder, "benchmark"), "row_key")
    return _without(numbered, leaks.where("contaminated"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words the mix takes of each document, by its source's weight."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

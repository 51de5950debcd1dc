"""Reports over the corpus tables ``documents``, ``pages`` and ``benchmark``.

Each takes a session and the folder that holds the tables as Parquet, applies one
operator with its production settings to the whole table, and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm import (conversation_trie, decontaminate, exact_dedup, language_id, line_dedup, near_dedup,
                          passage_dedup, periodic_runs, secret_scan, source_mix, token_counts, vector_links, warc)
from ratefold.llm.store import read_table

TOKEN_LIMIT = 512
# Documents whose id hashes to this remainder of 4 are never learned from.
HELD_OUT = 2


def document_tokens(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of every document, and which exceed the context limit.

    ``tokenizer`` is a file in the folder that TOKENIZER_DIR names, or a path."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    counted = token_counts.count_tokens(docs, path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those equal up to blanks."""
    docs = read_table(spark, folder, "documents")
    content = exact_dedup.squeeze_blanks(F.col("text"))
    marked = exact_dedup.mark_duplicates(docs, content, carry={"text_sha256": F.sha2(content, 256)})
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because other documents repeat them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that sources meet their target weights."""
    mix = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    learned = len(secret_scan.KINDS) - 1

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < learned)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and whose."""
    leaks = decontaminate.find_leaks(read_table(spark, folder, "documents"),
                                     read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), "contaminated")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.read_bundles(warc.write_bundles(pages))
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one that stays."""
    groups = near_dedup.find_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because an earlier passage holds them."""
    left = passage_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"))


def periodic_texts(docs: DataFrame) -> DataFrame:
    """Word runs that repeat with a short period in each of ``docs(doc_id, text)``: their
    number, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("top", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
                    (-F.col("top.col1")).alias("length"), F.col("top.period").alias("period"),
                    F.expr("-1000 * top.col1 div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def shared_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What conversations share from their first turn on, node by node."""
    return conversation_trie.build_trie(turns, conversations)

"""The operators applied to a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (collocations, decontaminate, jaccard_join, licence_scan, line_dedup, mixing, page_text, quality_rules, secret_scan, simhash,
                         span_dedup, token_alignment, toxicity)
from tessera.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in a run of 10 words of a benchmark item, and the items found."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, similarity 0.75 or more."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of all ids is held out from the labels that are learned."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scores = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(labels.filter(~held_out), docs))
    return scores.select("row.doc_id", "score", "evidence").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.allocate(docs, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys, long hexadecimal strings and other secrets."""
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    found = secret_scan.scan(read_table(spark, folder, "documents"), rules)
    base = F.filter("spans", lambda s: s["number"] < len(secret_scan.BASE_RULES))
    numbers = F.transform("spans", lambda s: s["number"])
    count = [(F.size(numbers) - F.size(F.array_remove(numbers, k))).cast("long").alias(f"n_{r.kind}")
             for k, r in enumerate(secret_scan.BASE_RULES)]
    return found.select(F.col("id").alias("doc_id"), *count, F.sha2(secret_scan.written(base, rules), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans"), rules).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, whether it fails the fixed limits, and whether the learned rules keep it."""
    judged = quality_rules.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stood earlier in the corpus."""
    found = span_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.size("removed").alias("n_removed"), "text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stood earlier in the corpus, but for one word or short field."""
    found = line_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.size("removed").alias("n_removed"), "text")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licence_scan.scan(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents that fingerprints two bits apart connect."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Every language's 2,000 phrases whose words most belong together."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level BPE and a sentencepiece model cut every document.

    ``tokenizers`` is the folder of their files; by default the environment variable TOKENIZER_DIR names it.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(read_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))

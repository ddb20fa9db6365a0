"""From raw documents to a training mix: the corpus operators of ``tessera.llm`` in a row.

Every stage takes (spark, docs, folder), works on all documents the one before it kept, and is stored
before the next one starts, so a lost executor costs part of one stage only.  ``folder`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, jaccard_join, line_dedup, mixing, toxicity
from tessera.session import work_dir
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below a half."""
    index = toxicity.fit(read_table(spark, folder, "labels"), docs)
    return toxicity.score(docs, index).filter("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stood in an earlier one; those of which no word is left go."""
    found = line_dedup.without_repeats(docs).filter((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return found.select(*(F.col("text") if c == "text" else length.alias(c) if c == "n_chars" else F.col(f"row.{c}") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates; rows without an id are in no group."""
    first = jaccard_join.near_duplicates(docs).filter("id = component").select(F.col("id").alias("doc_id")).distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of 10 words with a benchmark item."""
    found = decontaminate.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.filter("n_hit > 0").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents in ``folder``."""
    docs, work = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.mode("overwrite").parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

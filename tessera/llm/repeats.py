"""Which parts of documents repeat an earlier part, for parts known by hashed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

#: More parts than any document has.
_PARTS = 1 << 31


def keyed(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes, ``one`` and ``two``, that stand for the values."""
    return [F.xxhash64(*values).alias("one"), F.xxhash64(F.lit(1), *values).alias("two")]


def place(id: Column, begin: Column) -> Column:
    """One number by which all parts of the corpus are in order: by id (an integer), then position."""
    return (id.cast("decimal(20,0)") * F.lit(_PARTS).cast("decimal(11,0)") + begin).cast("decimal(38,0)")


def stored(keys: DataFrame) -> DataFrame:
    """Keys of parts, computed once and kept in the session's checkpoint folder."""
    folder = work_dir(keys.sparkSession, "part-keys")
    keys.write.mode("overwrite").parquet(folder)
    return keys.sparkSession.read.parquet(folder)


def later_parts(keys: DataFrame) -> DataFrame:
    """id, begin and end of the parts that repeat an earlier one; some may stand there more than once.

    ``keys`` holds one, two, id, begin and end: parts ``begin`` to ``end`` of a document have
    that key.  They repeat an earlier part if the key also occurs in a document of smaller id, or
    further up in the same one.  Keys are counted, never paired, so a frequent one costs no more than
    its rows.  They are read twice, so they are best ``stored``.
    """
    own = place(F.col("id"), F.col("begin"))
    first = keys.groupBy("one", "two").agg(F.min(own).alias("first"), F.max(own).alias("last")).filter("first < last").drop("last")
    return keys.join(first, ["one", "two"]).filter(own > F.col("first")).select("id", "begin", "end")


def removed_parts(later: DataFrame) -> DataFrame:
    """id and removed (the positions of all parts from a begin to its end) of the documents that have any."""
    spans = later.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    parts = F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["end"])))
    return spans.select("id", F.array_sort(F.array_distinct(parts)).alias("removed"))


def parted(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """row (a struct of all columns but the text), id and text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    return docs.select(F.struct(*others).alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def without(rows: DataFrame, removed: DataFrame, pattern: str, glue: str) -> DataFrame:
    """row, text and removed of ``parted`` documents, the removed parts taken out of the text.

    ``pattern`` splits the text into its parts, ``glue`` stands between them.
    """
    out = rows.join(removed, "id", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    parts = F.split("text", pattern, -1)
    kept = F.filter(F.transform(parts, lambda x, i: F.when(~F.array_contains("removed", i), x)), lambda x: x.isNotNull())
    return out.select("row", F.when(F.size("removed") > 0, F.array_join(kept, glue)).otherwise(F.col("text")).alias("text"), "removed")

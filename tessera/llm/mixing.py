"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often.  Running sums of these expected
copies, shifted by one random offset per source, cross an integer as often as the document is taken.
The sums run over blocks of bounded size, so a source that holds most documents needs no task of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

#: A document longer than this part of its source is large: its copies are settled before the others'.
LARGE = 50
#: Rows of a block at least; blocks grow with the square root of the table, as does their number.
LEAST_BLOCK = 256


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """source, source_size, target for a table of source and source_size.

    Sources in order of code points, null last, have the weights in turn.  Together they get ``share``
    times all sizes; none gets over ``most`` times its own, and what it would have had goes to the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    sizes = checkpointed(sizes.select("source", "source_size", weight.alias("weight")))
    cap = F.col("source_size") * F.lit(float(most))
    total, rate = sizes.agg(F.sum("source_size") * F.lit(float(share)), F.sum("weight")).first()
    rate = (total or 0.0) / (rate or 1.0)
    while True:
        full = F.col("weight") * rate > cap
        filled, still = sizes.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        after = (total - filled) / still if still else rate
        if math.isclose(after, rate, rel_tol=1e-12) or after < rate:
            return sizes.select("source", "source_size", F.least(F.col("weight") * rate, cap).alias("target"))
        rate = after


def allocate(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1),
             share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """row (a struct of the columns of ``docs``), size, source_size, target and copies of every row.

    Within a source documents are taken in order of their size class, so that long and short ones
    have their share.  Chance would throw the words taken far off the target where a document is longer
    than a fiftieth of its source; such documents, fewer than fifty, are expected a whole number of times,
    rounded so that their sum stays near what it should be, and the others make up the difference.

    The same table and ``seed`` give the same copies.  Null sources are one source; a row of size 0 is
    sampled like any other; an empty table gives an empty one; equal rows may change places.
    """
    rows = checkpointed(docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), F.col(key).alias("key")))
    target = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rows = _joined(rows, target, "source").withColumn("large", F.col("size") * LARGE > F.col("source_size"))
    expected = checkpointed(_expected(rows, most))
    block = max(LEAST_BLOCK, math.isqrt(rows.count()))
    rows = rows.withColumn("class", F.when(F.col("large"), 1000).otherwise(F.floor(4 * F.log2(F.col("size") + 1))).cast("int"))
    classes = rows.groupBy("source", "class").agg(F.ceil(F.count("*") / block).alias("blocks"))
    block_of = F.when(F.col("large"), 0).otherwise(F.pmod(F.xxhash64("key", "size"), "blocks"))
    rows = _joined(rows, classes, "source", "class").withColumn("block", block_of)
    cells = rows.groupBy("source", "class", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy(F.desc("class"), "block")) - F.col("n")
    cells = _joined(cells.select("source", "class", "block", before.alias("before")), expected, "source")
    within = F.row_number().over(Window.partitionBy("source", "class", "block").orderBy(F.desc("size"), "key"))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rank = F.col("before") + F.col("within")
    crossed = F.floor(offset + F.col("each") * rank) - F.floor(offset + F.col("each") * (rank - 1))
    copies = F.when(F.col("large"), F.get("settled", F.col("within") - 1)).otherwise(crossed)
    return _joined(rows.withColumn("within", within), cells, "source", "class", "block").select(
        "row", "size", "source_size", "target", copies.cast("long").alias("copies"))


def _expected(rows: DataFrame, most: float) -> DataFrame:
    """source, settled (the copies of its large documents, longest first) and each (expected copies of any other)."""
    sums = rows.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("source_size"),
        F.sum(F.when(~F.col("large"), F.col("size")).otherwise(0)).alias("rest"),
        F.sort_array(F.collect_list(F.when(F.col("large"), F.col("size"))), asc=False).alias("sizes"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def settle(state, size):
        owed = state["owed"] + size * F.col("rate")
        copies = F.greatest(F.lit(0), F.least(F.lit(int(most)), F.round(owed / size).cast("int")))
        return F.struct((owed - copies * size).alias("owed"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    sums = sums.withColumn("rate", rate).withColumn("large", F.aggregate("sizes", start, settle))
    each = F.when(F.col("rest") > 0, F.col("rate") + F.col("large.owed") / F.col("rest")).otherwise(F.col("rate"))
    return sums.select("source", F.col("large.copies").alias("settled"), F.greatest(F.lit(0.0), F.least(F.lit(float(most)), each)).alias("each"))


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as many times as it is taken."""
    taken = allocate(docs, word_count(F.col(text)), **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def _joined(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Inner join on columns that may be null."""
    right = right.select(*(F.col(c).alias(f"_{c}" if c in names else c) for c in right.columns))
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"_{n}"))
    return left.join(right, condition).drop(*(f"_{n}" for n in names))

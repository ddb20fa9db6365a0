"""Which stains rise and fall together in neighbouring cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbour_sums(cells: DataFrame, values: DataFrame, radius: float) -> DataFrame:
    """image_id, nucleus, source_id, c and around: a stain's values summed over the nucleus's neighbours.

    Neighbours' centres are at most ``radius`` apart.  Each nucleus meets only those in its own square of that
    side and the eight around it.
    """
    square = [F.floor(F.col(n) / radius).alias(f"square_{n}") for n in "yx"]
    near = [F.explode(F.sequence(F.col(f"square_{n}") - 1, F.col(f"square_{n}") + 1)).alias(f"square_{n}") for n in "yx"]
    here = cells.select("image_id", "nucleus", "y", "x", *square)
    around = here.select("image_id", F.col("nucleus").alias("of"), F.col("y").alias("of_y"), F.col("x").alias("of_x"), near[0], F.col("square_x"))
    around = around.select("image_id", "of", "of_y", "of_x", "square_y", near[1])
    apart = (F.col("y") - F.col("of_y")) ** 2 + (F.col("x") - F.col("of_x")) ** 2
    pairs = around.join(here, ["image_id", "square_y", "square_x"]).filter((F.col("nucleus") != F.col("of")) & (apart <= radius ** 2))
    return pairs.select("image_id", "of", "nucleus").join(values, ["image_id", "nucleus"]).groupBy(
        "image_id", F.col("of").alias("nucleus"), "source_id", "c").agg(F.sum("value").alias("around"), F.count("*").alias("n"))


def neighbour_correlation(cells: DataFrame, values: DataFrame, radius: float) -> DataFrame:
    """Pearson's r, over all ordered pairs of neighbours, of stain a in one with stain b in the other.

    ``cells`` holds image_id, nucleus, y and x, ``values`` image_id, nucleus, source_id, c and value of every
    stain in every nucleus.  One row for every two stains of an image, a stain with itself included; a is the
    smaller by source_id, then c.  r is null without neighbours, or if a stain is the same in all of them.
    """
    nucleus, stain = ["image_id", "nucleus"], ["image_id", "source_id", "c"]
    # A nucleus counts once for each of its neighbours, on either side of a pair.
    counted = values.join(neighbour_sums(cells, values, radius), [*nucleus, "source_id", "c"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    own = F.when(F.col("n") > 0, F.col("value"))
    means = counted.groupBy(*stain).agg(F.sum("n").alias("n_pairs"), (F.sum(F.col("n") * own) / F.sum("n")).alias("mean"), (F.min(own) < F.max(own)).alias("varies"))
    # Values are taken from their mean, so that large ones don't cancel.
    rows = counted.filter("n > 0").join(means, stain).select(
        *nucleus, F.struct("source_id", "c").alias("stain"), "n", (F.col("value") - F.col("mean")).alias("off"), (F.col("around") - F.col("n") * F.col("mean")).alias("around"))
    spread = rows.groupBy("image_id", "stain").agg(F.sqrt(F.sum(F.col("n") * F.col("off") ** 2)).alias("spread"))
    one, two = (rows.select(*nucleus, F.col("stain").alias(k), F.col(v).alias(f"{v}_{k}")) for k, v in (("a", "off"), ("b", "around")))
    shared = one.join(two, nucleus).filter("a <= b").groupBy("image_id", "a", "b").agg(F.sum(F.col("off_a") * F.col("around_b")).alias("shared"))
    stains = means.select("image_id", F.struct("source_id", "c").alias("stain"), "n_pairs", "varies").join(spread, ["image_id", "stain"], "left")
    a, b = (stains.select("image_id", *(F.col(n).alias(k if n == "stain" else f"{n}_{k}") for n in ("stain", "n_pairs", "varies", "spread"))) for k in "ab")
    r = F.col("shared") / F.col("spread_a") / F.col("spread_b")
    r = F.when(F.col("varies_a") & F.col("varies_b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return a.join(b, "image_id").filter("a <= b").join(shared, ["image_id", "a", "b"], "left").select(
        "image_id", F.col("a.source_id").alias("source_a"), F.col("a.c").alias("c_a"), F.col("b.source_id").alias("source_b"), F.col("b.c").alias("c_b"),
        F.col("n_pairs_a").alias("n_pairs"), r.alias("r"))

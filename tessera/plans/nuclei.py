"""Cell nuclei of whole slides, measured in every stain of every staining round of the sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import chunks, correct, neighbours, stats, tissue
from tessera.operators import registration as reg
from tessera.plans.common import Collection
from tessera.session import checkpointed, work_dir


def _placed(col: Collection) -> DataFrame:
    """Rounds placed on another known slide."""
    known = col.headers.select(F.col("image_id").alias("anchor_id")).distinct()
    return col.table("round_placements").filter("image_id != anchor_id").join(known, "anchor_id", "left_semi")


def nuclear_stains(col: Collection) -> DataFrame:
    """image_id and c, the first channel named after DAPI or Hoechst, of every slide that isn't placed on another; c is null if there is none."""
    bases = col.headers.select("image_id").distinct().join(_placed(col), "image_id", "left_anti")
    stains = col.channels.filter(F.col("name").rlike("(?i)dapi|hoechst")).groupBy("image_id").agg(F.min("c").alias("c"))
    return bases.join(stains, "image_id", "left")


def _stain_chunks(col: Collection, bases: DataFrame) -> DataFrame:
    """image_id (the base), ty, tx, source_id, c and px of all channels of the bases and of the rounds placed on them."""
    shown = chunks.distinct_chunks(col.tiles.filter("level = 0 and t = 0 and z = 0 and px is not null"))
    placed = _placed(col).join(bases.select(F.col("image_id").alias("anchor_id")), "anchor_id", "left_semi").withColumnRenamed(
        "anchor_id", "subfolder").withColumn("file_name", F.col("image_id"))
    sizes = col.slide_sizes.drop("chunk_h", "chunk_w").join(col.slide_grid, "image_id")
    members = placed.select("subfolder", "file_name", "image_id").join(sizes, "image_id").select(
        "subfolder", "file_name", "image_id", F.lit(0).alias("ymin"), F.col("size_y").alias("ymax"), F.lit(0).alias("xmin"), F.col("size_x").alias("xmax"))
    frames = placed.select("subfolder").distinct().join(sizes.withColumnRenamed("image_id", "subfolder"), "subfolder")
    warped = reg.warp(shown, members, placed, frames, col.slide_grid, col.planes.filter("t = 0 and z = 0"))
    source = placed.select(reg.member_key().alias("image_id"), "subfolder", F.col("image_id").alias("source_id"))
    own = shown.join(bases.select("image_id"), "image_id", "left_semi").select("image_id", "ty", "tx", F.col("image_id").alias("source_id"), "c", "px")
    return own.unionByName(warped.join(source, "image_id").select(F.col("subfolder").alias("image_id"), "ty", "tx", "source_id", "c", "px"))


def measure_nuclei(spark: SparkSession, root: str, size_px: int = 50, out_root: str | None = None) -> DataFrame:
    """Every nucleus (its centre y, x and n_px pixels) with its mean value in every stain of every round of the sample.

    Nuclei are what stands out of the nuclear stain's opened background (windows of ``size_px``) by more than the
    threshold that best splits the slide into two classes.  Pixels that touch by side or corner are one nucleus.
    Slides without a nuclear stain are listed in ``_no_nuclear_stain`` under ``out_root`` (by default a new work folder).
    """
    col = Collection(spark, root)
    stains = checkpointed(nuclear_stains(col))
    stains.filter("c is null").select("image_id").write.parquet(f"{(out_root or work_dir(spark, 'nuclei')).rstrip('/')}/_no_nuclear_stain")
    bases = stains.filter("c is not null")
    tiles, grid = (df.filter("level = 0 and t = 0 and z = 0").join(bases, ["image_id", "c"], "left_semi") for df in (col.tiles, col.grid))
    key = ["image_id", "ty", "tx"]
    plane = correct.zero_filled(chunks.distinct_chunks(tiles))
    opened = correct.correct(tiles, grid, [{"method": "morph_opening", "size_px": size_px}]).select(*key, F.col("px").alias("low"))
    above = plane.join(opened, key).withColumn("px", F.zip_with("px", "low", lambda a, b: a - b)).drop("low")
    relief = checkpointed(chunks.with_absent(above, grid, tiles))
    limits = tissue.thresholds(stats.value_histogram(relief, ["image_id"]))
    found, sums = tissue.measured_pieces(relief, grid, limits, _stain_chunks(col, bases))
    # A stain counts wherever its slide has a chunk, also where it shows nothing.
    rounds = bases.select("image_id", F.col("image_id").alias("source_id")).unionByName(
        _placed(col).select(F.col("anchor_id").alias("image_id"), F.col("image_id").alias("source_id")))
    seen = col.planes.filter("t = 0 and z = 0").select(F.col("image_id").alias("source_id"), "c").distinct()
    names = col.channels.select(F.col("image_id").alias("source_id"), "c", "name")
    every = found.join(rounds.join(seen, "source_id").join(names, ["source_id", "c"], "left"), "image_id")
    return every.join(sums, ["image_id", "number", "source_id", "c"], "left").select(
        "image_id", F.col("number").cast("long").alias("nucleus"), "y", "x", "n_px", "source_id", "c", "name",
        (F.coalesce("total", F.lit(0)) / F.col("n_px")).alias("mean_value"))


def correlate_neighbours(spark: SparkSession, root: str, radius_px: float = 50.0) -> DataFrame:
    """For every sample, how far each two stains rise and fall together in nuclei at most ``radius_px`` apart."""
    measured = checkpointed(measure_nuclei(spark, root))
    cells = measured.select("image_id", "nucleus", "y", "x").distinct()
    return neighbours.neighbour_correlation(cells, measured.select("image_id", "nucleus", "source_id", "c", F.col("mean_value").alias("value")), radius_px)

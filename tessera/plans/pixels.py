"""Pixel jobs over level 0 of every slide: de-duplication, selection, pointwise maps,
channel sums, windows, samples, pyramids and contrast statistics.

Chunk rules shared by every job here: repeated rows of one chunk key are
copies and count once; an absent chunk, or one whose ``px`` is null, holds
zeros; a plane's size is SizeY x SizeX of its slide's first OME image, else
the extent of its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pointwise, pyramid, select, stats
from tessera.operators.chunks import distinct_chunks
from tessera.plans.common import Collection
from tessera.schema import GEOMETRY, KEY


def dedup_tiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per chunk key with the number of copies delivered; null px rows are kept."""
    tiles = Collection(spark, root).tiles
    return tiles.groupBy(*KEY).agg(
        *[F.any_value(c).alias(c) for c in GEOMETRY],
        F.any_value("px").alias("px"),
        F.count(F.lit(1)).alias("copies"),
    )


def select_planes(spark: SparkSession, root: str, level: int = 0, t: int = 0, z: int = 0,
                  channels: list[int] | None = None) -> DataFrame:
    """Distinct chunks of the chosen planes; the filter reaches the Parquet scan before de-duplication."""
    tiles = Collection(spark, root).tiles
    return distinct_chunks(tiles.filter(select.plane_filter(level, t, z, channels))).select(*KEY, *GEOMETRY, "px")


def threshold_pixels(spark: SparkSession, root: str, value: int = 10) -> DataFrame:
    """Every distinct chunk with values below ``value`` set to 0."""
    return pointwise.threshold(Collection(spark, root).distinct_tiles, value)


def cast_pixels(spark: SparkSession, root: str, dtype: str | None = "uint8") -> DataFrame:
    """Every distinct chunk converted to ``dtype`` with unsigned wrap-around."""
    return pointwise.cast_pixels(Collection(spark, root).distinct_tiles, dtype)


def recipe_step(spark: SparkSession, root: str, recipe_id: str, step: int = 0):
    """One row of the correction recipe table as a dict (None when absent)."""
    rows = (
        Collection(spark, root).table("correction_recipes")
        .filter((F.col("recipe_id") == recipe_id) & (F.col("step") == step))
        .limit(1).collect()
    )
    return rows[0].asDict() if rows else None


def rescale_window(spark: SparkSession, root: str, recipe_id: str = "window_8bit") -> DataFrame:
    """Every distinct chunk clipped to the recipe's input window and mapped onto its output range."""
    p = recipe_step(spark, root, recipe_id)
    if p is None:
        raise ValueError(f"no recipe {recipe_id!r}")
    return pointwise.rescale_window(Collection(spark, root).distinct_tiles, p["in_low"], p["in_high"],
                                    p["out_range"] or "uint16")


def rescale_minmax(spark: SparkSession, root: str, scope: str = "channel") -> DataFrame:
    """Every distinct chunk with its channel's observed range stretched onto 0..65535."""
    col = Collection(spark, root)
    return stats.rescale_minmax(col.distinct_tiles, scope, limits_from=col.tiles)


def stretch_uint8(spark: SparkSession, root: str, quantile: float = 0.95) -> DataFrame:
    """Level-0 chunks at t=0, z=0 mapped from each channel's minimum..quantile onto 0..255."""
    col = Collection(spark, root)
    return stats.stretch_uint8(col.distinct_tiles, col.grid, quantile)


def squash_channels(spark: SparkSession, root: str) -> DataFrame:
    """Sum over all channels at every level-0 pixel, as channel 0."""
    tiles = Collection(spark, root).tiles.filter(F.col("level") == 0)
    return select.squash_channels(tiles)


def compose_rgb(spark: SparkSession, root: str, quantile: float = 0.95) -> DataFrame:
    """Display-stretched channels packed into RGB pixels (r*65536 + g*256 + b)."""
    return select.compose_rgb(stretch_uint8(spark, root, quantile))


def read_window(spark: SparkSession, root: str, y: int = 0, x: int = 0, h: int = 1024, w: int = 1024) -> DataFrame:
    """One rectangle of every level-0 plane, clipped to the plane."""
    col = Collection(spark, root)
    return select.read_window(col.tiles, col.grid, y, x, h, w)


def extract_channel(spark: SparkSession, root: str, name: str = "DAPI") -> DataFrame:
    """For every slide, the distinct level-0 chunks of its first channel named ``name``."""
    col = Collection(spark, root)
    return distinct_chunks(select.extract_channel(col.tiles, col.channels, name))


def slides_lacking_channel(spark: SparkSession, root: str, name: str = "DAPI") -> DataFrame:
    """Slides without a channel named ``name`` and the channel names they have."""
    col = Collection(spark, root)
    return select.channels_lacking(col.channels, col.headers, name)


def signal_tiles(spark: SparkSession, root: str, size=(256, 256), threshold: int = 0) -> DataFrame:
    """Full windows of each slide whose brightest pixel over all channels is above ``threshold``."""
    col = Collection(spark, root)
    return select.signal_windows(col.tiles, col.grid, size, threshold)


def sample_tiles(spark: SparkSession, root: str, n: int = 1, seed: int = 0, signal_only: bool = False) -> DataFrame:
    """Reproducible random full chunk positions per slide, shared by all its channels."""
    col = Collection(spark, root)
    return select.sample_positions(col.tiles, col.slide_grid, n, seed, signal_only)


def describe_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Levels, level sizes and chunk sizes of each slide's stored pyramid, from chunk keys only."""
    return pyramid.describe_pyramid(Collection(spark, root).tiles.drop("px"))


def pyramid_pad(spark: SparkSession, root: str, num_levels: int = 4) -> DataFrame:
    """Levels 1..num_levels-1 by repeated zero-padded 2x2 means."""
    col = Collection(spark, root)
    return pyramid.pyramid_pad(col.tiles.filter(F.col("level") == 0), col.grid, num_levels)


def pyramid_trim(spark: SparkSession, root: str, num_levels: int = 4) -> DataFrame:
    """Levels 1..num_levels-1 as exact block means over complete 2^k blocks."""
    col = Collection(spark, root)
    return pyramid.pyramid_trim(col.tiles.filter(F.col("level") == 0), col.grid, num_levels)


def downsample(spark: SparkSession, root: str, factor: int = 4) -> DataFrame:
    """One reduced level straight from level 0 by block means at ``factor``."""
    col = Collection(spark, root)
    return pyramid.downsample(col.tiles.filter(F.col("level") == 0), col.grid, factor)


def contrast_limits(spark: SparkSession, root: str, low: float = 0.01, high: float = 0.995) -> DataFrame:
    """Exact display range per slide and channel of the level-0 plane at t=0, z=0."""
    col = Collection(spark, root)
    return stats.contrast_limits(col.distinct_tiles, col.grid, low, high)


def contrast_limits_approx(spark: SparkSession, root: str, low: float = 0.01, high: float = 0.995) -> DataFrame:
    """Display range per slide and channel from mergeable quantile sketches."""
    col = Collection(spark, root)
    return stats.contrast_limits_approx(col.distinct_tiles, col.grid, low, high)

"""Contrast statistics: exact and approximate percentiles, display ranges.

Exact percentiles come from value histograms: every chunk is exploded and
counted per (group, value) with map-side partial aggregation, so what is
shuffled is bounded by the number of distinct values (at most 65,536 for
uint16), not by the number of pixels.  Zeros of absent or undecodable
chunks are added as one weighted histogram row.  Spark's exact
``percentile`` with a frequency column then interpolates linearly at rank
``p (n - 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schema import GEOMETRY, KEY, PLANE


def value_histogram(tiles: DataFrame, group: list[str]) -> DataFrame:
    """(group..., v, n): how often each value occurs in the decodable chunks of each group."""
    return (
        tiles.filter(F.col("px").isNotNull())
        .select(*group, F.explode("px").alias("v"))
        .groupBy(*group, "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def histogram_with_zeros(tiles: DataFrame, planes: DataFrame, group: list[str]) -> DataFrame:
    """Histogram per group including the zeros of absent and undecodable chunks.

    ``planes``: group columns plus ``n_total``, the number of pixels of the
    group (plane size).  ``tiles`` must hold distinct chunks.
    """
    hist = value_histogram(tiles, group)
    present = (
        tiles.filter(F.col("px").isNotNull())
        .groupBy(*group)
        .agg(F.sum(F.col("h").cast("long") * F.col("w")).alias("n_present"))
    )
    zeros = (
        planes.select(*group, "n_total")
        .join(present, group, "left")
        .select(*group, F.lit(0).alias("v"), (F.col("n_total") - F.coalesce(F.col("n_present"), F.lit(0))).alias("n"))
        .filter(F.col("n") > 0)
    )
    return hist.unionByName(zeros)


def percentiles_from_histogram(hist: DataFrame, group: list[str], ps: list[float]) -> DataFrame:
    """Exact linear-interpolation percentiles ``ps`` per group, plus min, max and count."""
    agg = hist.groupBy(*group).agg(
        F.percentile(F.col("v"), list(ps), F.col("n")).alias("_p"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.sum("n").alias("n_px"),
    )
    return agg.select(*group, *[F.col("_p")[i].alias(f"p{i}") for i in range(len(ps))], "vmin", "vmax", "n_px")


def limits(hist: DataFrame, group: list[str], low: float, high: float, zero_default: bool = True) -> DataFrame:
    """Display range (lo, hi) per group; (0, 1) when every value is 0 and ``zero_default``."""
    p = percentiles_from_histogram(hist, group, [low, high])
    all_zero = F.col("vmax") == 0
    lo = F.col("p0")
    hi = F.col("p1")
    if zero_default:
        lo = F.when(all_zero, F.lit(0.0)).otherwise(lo)
        hi = F.when(all_zero, F.lit(1.0)).otherwise(hi)
    return p.select(*group, lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), "vmin", "vmax", "n_px")


def plane_totals(grid: DataFrame) -> DataFrame:
    return grid.withColumn("n_total", F.col("size_y").cast("long") * F.col("size_x"))


def contrast_limits(tiles: DataFrame, grid: DataFrame, low: float = 0.01, high: float = 0.995,
                    by: str = "channel", t: int = 0, z: int = 0) -> DataFrame:
    """Exact display range per slide and channel of the level-0 plane at (t, z).

    ``tiles`` must hold distinct chunks; ``grid`` the plane sizes.
    """
    sel = tiles.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z))
    g = plane_totals(grid.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z)))
    group = ["image_id", "c"]
    hist = histogram_with_zeros(sel, g.select(*group, "n_total"), group)
    return limits(hist, group, low, high).select("image_id", "c", "lo", "hi")


def contrast_limits_approx(tiles: DataFrame, grid: DataFrame, low: float = 0.01, high: float = 0.995,
                           t: int = 0, z: int = 0, steps: int = 1000, accuracy: int = 100000) -> DataFrame:
    """Approximate display range from mergeable percentile sketches.

    Per channel one sketch of the decoded values is built with partial
    aggregation (no value list is gathered) and read at ``steps + 1`` evenly
    spaced fractions.  Zeros of absent chunks sit at the bottom of the
    order, so the wanted rank is first shifted past them; the nearest grid
    fraction then stands for the shifted rank.  Results are values that
    occur in the plane, within about ``1/steps`` of the exact rank.
    """
    sel = tiles.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z) & F.col("px").isNotNull())
    g = plane_totals(grid.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z)))
    fractions = [i / steps for i in range(steps + 1)]
    sk = (
        sel.select("image_id", "c", F.explode("px").alias("v"))
        .groupBy("image_id", "c")
        .agg(
            F.percentile_approx("v", fractions, accuracy).alias("q"),
            F.count(F.lit(1)).alias("m"),
            F.max("v").alias("vmax"),
        )
    )
    j = g.select("image_id", "c", "n_total").join(sk, ["image_id", "c"], "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    zeros = F.col("n_total") - m

    def at(p: float) -> Column:
        rank = F.lit(p) * (F.col("n_total") - 1)
        shifted = (rank - zeros) / F.greatest(m - 1, F.lit(1))
        idx = F.round(F.least(F.greatest(shifted, F.lit(0.0)), F.lit(1.0)) * steps).cast("int")
        return F.when(rank < zeros, F.lit(0.0)).otherwise(F.element_at(F.col("q"), idx + 1).cast("double"))

    all_zero = F.coalesce(F.col("vmax"), F.lit(0)) == 0
    return j.select(
        "image_id",
        "c",
        F.when(all_zero, F.lit(0.0)).otherwise(at(low)).alias("lo"),
        F.when(all_zero, F.lit(1.0)).otherwise(at(high)).alias("hi"),
    )


def sync_contrast(a: DataFrame, b: DataFrame, strategy: str = "union") -> DataFrame:
    """One range per (image_id, c) across two variants: union or intersection of the ranges."""
    j = a.select("image_id", "c", F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a")).join(
        b.select("image_id", "c", F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b")), ["image_id", "c"], "full_outer"
    )
    if strategy == "union":
        lo = F.least("lo_a", "lo_b")
        hi = F.greatest("hi_a", "hi_b")
    elif strategy == "intersection":
        lo = F.greatest("lo_a", "lo_b")
        hi = F.least("hi_a", "hi_b")
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'union' or 'intersection'")
    return j.select("image_id", "c", lo.alias("lo"), hi.alias("hi"), (lo > hi).alias("inverted"))


def stretch_expr(px: Column, lo: Column, hi: Column) -> Column:
    """trunc(clip((v-lo)/(hi-lo), 0, 1) * 255); when hi = lo, 255 above lo and 0 otherwise."""
    flat = hi == lo
    return F.when(
        flat, F.transform(px, lambda v: F.when(v > lo, F.lit(255)).otherwise(F.lit(0)))
    ).otherwise(
        F.transform(
            px,
            lambda v: F.floor(
                F.least(F.greatest((v - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0)) * 255
            ).cast("int"),
        )
    )


def display_limits(tiles: DataFrame, grid: DataFrame, quantile: float = 0.95, t: int = 0, z: int = 0,
                   level: int = 0) -> DataFrame:
    """Per slide and channel: lo = minimum, hi = ``quantile`` percentile of the plane at (level, t, z)."""
    sel = tiles.filter((F.col("level") == level) & (F.col("t") == t) & (F.col("z") == z))
    g = plane_totals(grid.filter((F.col("level") == level) & (F.col("t") == t) & (F.col("z") == z)))
    group = ["image_id", "c"]
    hist = histogram_with_zeros(sel, g.select(*group, "n_total"), group)
    p = percentiles_from_histogram(hist, group, [quantile])
    return p.select("image_id", "c", F.col("vmin").cast("double").alias("lo"), F.col("p0").cast("double").alias("hi"))


def stretch_uint8(tiles: DataFrame, grid: DataFrame, quantile: float = 0.95, t: int = 0, z: int = 0) -> DataFrame:
    """Map each channel's minimum..quantile range onto 0..255, chunk by chunk; null pixels count as zeros."""
    lim = display_limits(tiles, grid, quantile, t, z)
    sel = tiles.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z))
    j = sel.join(lim, ["image_id", "c"])
    filled = F.coalesce("px", F.array_repeat(F.lit(0), F.col("h") * F.col("w")))
    return j.select(*KEY, *GEOMETRY, stretch_expr(filled, F.col("lo"), F.col("hi")).alias("px"))


def minmax(tiles: DataFrame, group: list[str]) -> DataFrame:
    """Minimum and maximum pixel value per group over decodable chunks."""
    return (
        tiles.filter(F.col("px").isNotNull() & (F.size("px") > 0))
        .groupBy(*group)
        .agg(F.min(F.array_min("px")).alias("lo"), F.max(F.array_max("px")).alias("hi"))
    )


def rescale_minmax(tiles: DataFrame, scope: str = "channel", limits_from: DataFrame | None = None) -> DataFrame:
    """Stretch the observed range onto 0..65535: trunc((v-lo)/(hi-lo)*65535); unchanged when lo = hi.

    ``scope='channel'`` takes lo and hi per slide and channel over all t and
    z of level 0 (of ``limits_from`` when given: minimum and maximum do not
    change with repeated chunks, so the raw table serves); ``scope='tile'``
    per chunk.
    """
    if scope == "tile":
        lo = F.array_min("px")
        hi = F.array_max("px")
        src = tiles
    elif scope == "channel":
        base = tiles if limits_from is None else limits_from
        src = tiles.join(minmax(base.filter(F.col("level") == 0), ["image_id", "c"]), ["image_id", "c"], "left")
        lo, hi = F.col("lo"), F.col("hi")
    else:
        raise ValueError(f"unknown scope {scope!r}; use 'channel' or 'tile'")
    flat = lo == hi
    px = F.when(F.col("px").isNull() | lo.isNull() | flat, F.col("px")).otherwise(
        F.transform("px", lambda v: F.floor((v - lo).cast("double") / (hi - lo).cast("double") * 65535).cast("int"))
    )
    return src.select(*KEY, *GEOMETRY, px.alias("px"))

"""Selecting chunks: planes, windows, named channels, signal windows and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.assemble import place, tile_pieces
from tessera.operators.chunks import slice_rect
from tessera.schema import GEOMETRY, KEY, PLANE


def plane_filter(level: int | None = 0, t: int | None = 0, z: int | None = 0, channels=None) -> Column:
    """A predicate on the plane columns; None leaves that column free."""
    cond = F.lit(True)
    for name, val in (("level", level), ("t", t), ("z", z)):
        if val is not None:
            cond = cond & (F.col(name) == val)
    if channels is not None:
        cond = cond & F.col("c").isin(list(channels))
    return cond


def read_window(tiles: DataFrame, grid: DataFrame, y: int = 0, x: int = 0, h: int = 1024, w: int = 1024) -> DataFrame:
    """One rectangle of every plane of ``grid`` (level 0), clipped to the plane, absent chunks as zeros.

    Only chunks that overlap the rectangle are read; their overlapping parts
    are placed on a one-chunk grid the size of the clipped window.
    """
    g = grid.filter(F.col("level") == 0)
    wy1 = F.least(F.lit(y + h), F.col("size_y"))
    wx1 = F.least(F.lit(x + w), F.col("size_x"))
    wgrid = g.select(
        *PLANE,
        (wy1 - y).alias("size_y"), (wx1 - x).alias("size_x"),
    ).filter((F.col("size_y") > 0) & (F.col("size_x") > 0) & (F.lit(y) >= 0) & (F.lit(x) >= 0))
    wgrid = wgrid.select(*PLANE, "size_y", "size_x", F.col("size_y").alias("chunk_h"), F.col("size_x").alias("chunk_w"))
    src = tiles.filter(
        (F.col("level") == 0)
        & (F.col("y0") < y + h) & (F.col("y0") + F.col("h") > y)
        & (F.col("x0") < x + w) & (F.col("x0") + F.col("w") > x)
    )
    out = place(tile_pieces(src, dy=-y, dx=-x), wgrid)
    return out.select("image_id", "t", "c", "z", "h", "w", "px")


def first_channel_named(channels: DataFrame, name: str) -> DataFrame:
    """image_id, c of the lowest-numbered channel of each slide whose name equals ``name`` exactly."""
    return channels.filter(F.col("name") == F.lit(name)).groupBy("image_id").agg(F.min("c").alias("c"))


def extract_channel(tiles: DataFrame, channels: DataFrame, name: str) -> DataFrame:
    """Level-0 chunks of each slide's first channel named ``name``, at every t and z."""
    keep = first_channel_named(channels, name)
    return tiles.filter(F.col("level") == 0).join(keep, ["image_id", "c"], "left_semi").select(*KEY, *GEOMETRY, "px")


def channels_lacking(channels: DataFrame, slides: DataFrame, name: str) -> DataFrame:
    """Slides without a channel named ``name``, with the names they do have."""
    have = first_channel_named(channels, name).select("image_id")
    names = channels.groupBy("image_id").agg(F.sort_array(F.collect_set("name")).alias("available"))
    return slides.select("image_id").join(have, "image_id", "left_anti").join(names, "image_id", "left")


def signal_windows(tiles: DataFrame, grid: DataFrame, size=(256, 256), threshold: int = 0,
                   t: int = 0, z: int = 0) -> DataFrame:
    """Full windows on a grid from (0,0) whose maximum over all channels is above ``threshold``.

    Each chunk reports the maximum of its part of every window it touches;
    the per-window maximum is then a plain aggregate, so nothing larger than
    a chunk is ever assembled.
    """
    sh, sw = size
    src = tiles.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z) & F.col("px").isNotNull())
    parts = (
        src.withColumn("wy", F.explode(F.sequence(F.floor(F.col("y0") / sh).cast("int"),
                                                  F.floor((F.col("y0") + F.col("h") - 1) / sh).cast("int"))))
        .withColumn("wx", F.explode(F.sequence(F.floor(F.col("x0") / sw).cast("int"),
                                               F.floor((F.col("x0") + F.col("w") - 1) / sw).cast("int"))))
    )
    r0 = F.greatest(F.col("wy") * sh, F.col("y0")) - F.col("y0")
    r1 = F.least((F.col("wy") + 1) * sh, F.col("y0") + F.col("h")) - F.col("y0")
    c0 = F.greatest(F.col("wx") * sw, F.col("x0")) - F.col("x0")
    c1 = F.least((F.col("wx") + 1) * sw, F.col("x0") + F.col("w")) - F.col("x0")
    whole = (r0 == 0) & (c0 == 0) & (r1 == F.col("h")) & (c1 == F.col("w"))
    part_max = F.when(whole, F.array_max("px")).otherwise(
        F.array_max(slice_rect(F.col("px"), F.col("w"), r0, c0, r1 - r0, c1 - c0))
    )
    per_window = parts.select("image_id", "wy", "wx", part_max.alias("m")).groupBy("image_id", "wy", "wx").agg(
        F.max("m").alias("max_value")
    )
    g = grid.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z)).groupBy("image_id").agg(
        F.max("size_y").alias("size_y"), F.max("size_x").alias("size_x")
    )
    inside = ((F.col("wy") + 1) * sh <= F.col("size_y")) & ((F.col("wx") + 1) * sw <= F.col("size_x"))
    out = per_window.join(g, "image_id").filter(inside)
    if threshold < 0:
        every = g.select(
            "image_id",
            F.explode(F.sequence(F.lit(0), F.floor(F.col("size_y") / sh).cast("int") - 1)).alias("wy"),
            "size_x",
        ).select("image_id", "wy", F.explode(F.sequence(F.lit(0), F.floor(F.col("size_x") / sw).cast("int") - 1)).alias("wx"))
        out = every.join(out.select("image_id", "wy", "wx", "max_value"), ["image_id", "wy", "wx"], "left").select(
            "image_id", "wy", "wx", F.coalesce("max_value", F.lit(0)).alias("max_value"))
    return out.filter(F.col("max_value") > threshold).select(
        "image_id", F.col("wy").cast("int").alias("wy"), F.col("wx").cast("int").alias("wx"),
        F.col("max_value").cast("int").alias("max_value"),
    )


def top_n_per_group(df: DataFrame, group: list[str], order: Column, n: int, buckets: int = 64) -> DataFrame:
    """The ``n`` rows of each group with the smallest ``order``, in two steps.

    Rows are first ranked within (group, hash bucket of the order), so even
    a group holding a large share of all rows is spread over ``buckets``
    tasks; at most ``n`` rows per bucket then meet in the final ranking.
    """
    df = df.withColumn("_ord", order).withColumn("_bucket", F.pmod(F.hash("_ord"), F.lit(buckets)))
    first = df.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("_ord"))).filter(
        F.col("_r") <= n
    )
    final = first.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy("_ord"))).filter(
        F.col("_r") <= n
    )
    return final.drop("_ord", "_bucket", "_r")


def full_positions(tiles: DataFrame, slide_grid: DataFrame, t: int = 0, z: int = 0) -> DataFrame:
    """(image_id, ty, tx, max_value) where every channel of the slide has a full-sized chunk.

    ``slide_grid``: image_id, chunk_h, chunk_w.  A channel counts for a
    slide when it has any level-0 chunk at (t, z).
    """
    sel = tiles.filter((F.col("level") == 0) & (F.col("t") == t) & (F.col("z") == z))
    n_ch = sel.groupBy("image_id").agg(F.count_distinct("c").alias("_nc"))
    j = sel.join(slide_grid.select("image_id", "chunk_h", "chunk_w"), "image_id")
    full = j.filter((F.col("h") == F.col("chunk_h")) & (F.col("w") == F.col("chunk_w")))
    per_pos = full.groupBy("image_id", "ty", "tx").agg(
        F.count_distinct("c").alias("_n"),
        F.max(F.coalesce(F.array_max("px"), F.lit(0))).alias("max_value"),
    )
    return per_pos.join(n_ch, "image_id").filter(F.col("_n") == F.col("_nc")).select("image_id", "ty", "tx", "max_value")


def sample_positions(tiles: DataFrame, slide_grid: DataFrame, n: int = 1, seed: int = 0,
                     signal_only: bool = False, t: int = 0, z: int = 0) -> DataFrame:
    """Up to ``n`` random full positions per slide, the same for the same seed and data.

    Each position's rank is an md5 hash of (seed, slide, ty, tx), so every
    qualifying position can be chosen and no state is needed to repeat a
    choice.  With ``signal_only`` only positions whose maximum is above 0
    qualify, unless a slide has none, in which case all of its positions do.
    """
    pos = full_positions(tiles, slide_grid, t, z)
    if signal_only:
        has_signal = pos.groupBy("image_id").agg(F.max((F.col("max_value") > 0).cast("int")).alias("_any"))
        pos = pos.join(has_signal, "image_id").filter((F.col("_any") == 0) | (F.col("max_value") > 0))
    order = F.md5(F.concat_ws("/", F.lit(str(seed)), F.col("image_id"), F.col("ty").cast("string"), F.col("tx").cast("string")))
    return top_n_per_group(pos.select("image_id", "ty", "tx"), ["image_id"], order, n)


def squash_channels(tiles: DataFrame) -> DataFrame:
    """Sum of all channels at each pixel, per slide, level, t, z and chunk position; c becomes 0.

    Copies of a chunk are collapsed by keeping distinct (c, px) pairs, and
    null or absent chunks add nothing; a group holds one chunk per channel.
    """
    pos = ["image_id", "level", "t", "z", "ty", "tx"]
    g = tiles.groupBy(*pos).agg(
        *[F.max(c).alias(c) for c in GEOMETRY],
        F.array_distinct(F.collect_list(F.when(F.col("px").isNotNull(), F.struct("c", "px")))).alias("_parts"),
    )
    n = F.col("h") * F.col("w")
    zero = F.array_repeat(F.lit(0), n)
    summed = F.aggregate(F.col("_parts"), zero, lambda acc, p: F.zip_with(acc, p["px"], lambda a, b: a + b))
    return g.select("image_id", "level", "t", F.lit(0).alias("c"), "z", "ty", "tx", *GEOMETRY, summed.alias("px"))


def compose_rgb(tiles8: DataFrame) -> DataFrame:
    """Pack 8-bit channels into r*65536 + g*256 + b per pixel.

    A slide with one channel gives grey; otherwise channels 0, 1 and 2 are
    red, green and blue, a missing one (or an absent chunk) is 0 and later
    channels are ignored.  A group holds at most one chunk per channel.
    """
    n_ch = tiles8.groupBy("image_id").agg(F.count_distinct("c").alias("_nc"))
    pos = ["image_id", "level", "t", "z", "ty", "tx"]
    g = tiles8.groupBy(*pos).agg(
        *[F.max(c).alias(c) for c in GEOMETRY],
        F.collect_list(F.when(F.col("px").isNotNull(), F.struct("c", "px"))).alias("_parts"),
    ).join(n_ch, "image_id")
    zero = F.array_repeat(F.lit(0), F.col("h") * F.col("w"))

    def channel(idx: int) -> Column:
        hit = F.filter("_parts", lambda p: p["c"] == idx)
        return F.when(F.size(hit) > 0, hit[0]["px"]).otherwise(zero)

    grey = F.when(F.size("_parts") > 0, F.col("_parts")[0]["px"]).otherwise(zero)
    r = F.when(F.col("_nc") == 1, grey).otherwise(channel(0))
    gch = F.when(F.col("_nc") == 1, grey).otherwise(channel(1))
    b = F.when(F.col("_nc") == 1, grey).otherwise(channel(2))
    rg = F.zip_with(r, gch, lambda x, y: x * 65536 + y * 256)
    px = F.zip_with(rg, b, lambda x, y: x + y)
    return g.select("image_id", "level", "t", F.lit(0).alias("c"), "z", "ty", "tx", *GEOMETRY, px.alias("px"))


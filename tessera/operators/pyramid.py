"""Resolution pyramids: block means of 2^k x 2^k pixels.

Two rules exist side by side:

* ``pyramid_pad``: each level from the truncated level before it, size
  ``ceil(n/2)``, odd edges padded with zeros (so they darken);
* ``pyramid_trim``: level k straight from level 0, size ``floor(n/2^k)``,
  value ``floor(sum of the 2^k block / 4^k)``, incomplete blocks dropped.

Block sums are taken inside each chunk by an Arrow task (a chunk may hold
partial blocks at its edges); the partial sums are then placed on the
output grid, where partial blocks from neighbouring chunks add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.assemble import place
from tessera.operators.chunks import ceil_div, source_id
from tessera.schema import PLANE

_PIECE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "image_id" else T.IntegerType()) for n in PLANE]
    + [T.StructField(n, T.IntegerType()) for n in ("oy", "ox", "oh", "ow")]
    + [T.StructField("vals", T.ArrayType(T.LongType())), T.StructField("sid", T.LongType())]
)
_ARROW_PIECE_SCHEMA = pa.schema(
    [pa.field(n, pa.string() if n == "image_id" else pa.int32()) for n in PLANE]
    + [pa.field(n, pa.int32()) for n in ("oy", "ox", "oh", "ow")]
    + [pa.field("vals", pa.list_(pa.int64())), pa.field("sid", pa.int64())]
)


def block_sums(a: np.ndarray, y0: int, x0: int, f: int):
    """Partial sums of the f x f blocks (aligned to multiples of f) touched by array ``a`` at (y0, x0)."""
    h, w = a.shape
    by0, bx0 = y0 // f, x0 // f
    # Where each block begins within the array, however much larger than the array a block is.
    rows, cols = (np.maximum(np.arange(first, (at + n - 1) // f + 1) * f - at, 0) for first, at, n in ((by0, y0, h), (bx0, x0, w)))
    return by0, bx0, np.add.reduceat(np.add.reduceat(a, rows, axis=0, dtype=np.int64), cols, axis=1)


def _block_fn(levels: list[tuple[int, int]] | None):
    """Block sums per chunk that isn't all zeros; with ``levels`` None each row's own ``_level`` and ``_factor`` are used.

    With ``levels``, a row that has ``_n_levels`` gets only the levels below it.
    """
    def fn(batches):
        for batch in batches:
            cols = {n: batch.column(n) for n in batch.schema.names}
            px = cols["px"]
            offsets = px.offsets.to_numpy()
            flat = px.values.to_numpy(zero_copy_only=False)
            valid = px.is_valid().to_numpy(zero_copy_only=False)
            plane = {n: cols[n].to_pylist() for n in PLANE}
            geo = {n: cols[n].to_numpy() for n in ("y0", "x0", "h", "w", "sid")}
            if levels is None:
                own_level = cols["_level"].to_numpy()
                own_factor = cols["_factor"].to_numpy()
            below = cols["_n_levels"].to_numpy() if "_n_levels" in cols else None
            out = {n: [] for n in _ARROW_PIECE_SCHEMA.names}
            for i in np.flatnonzero(valid):
                h, w = int(geo["h"][i]), int(geo["w"][i])
                a = flat[offsets[i]:offsets[i + 1]].reshape(h, w)
                if not a.any():
                    continue
                todo = levels if levels is not None else [(int(own_level[i]), int(own_factor[i]))]
                if below is not None:
                    todo = [(level, f) for level, f in todo if level < below[i]]
                for level, f in todo:
                    by0, bx0, sums = block_sums(a, int(geo["y0"][i]), int(geo["x0"][i]), f)
                    for n in PLANE:
                        out[n].append(plane[n][i])
                    out["level"][-1] = level
                    out["oy"].append(by0)
                    out["ox"].append(bx0)
                    out["oh"].append(sums.shape[0])
                    out["ow"].append(sums.shape[1])
                    out["vals"].append(sums.ravel())
                    out["sid"].append(int(geo["sid"][i]))
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_PIECE_SCHEMA)

    return fn


def block_pieces(tiles: DataFrame, levels: list[tuple[int, int]]) -> DataFrame:
    """Partial block sums of every chunk for each ``(output level, factor)``, but only below its ``_n_levels`` if ``tiles`` has that column."""
    src = tiles.select(
        *PLANE, "y0", "x0", "h", "w", "px", source_id(F.col("c"), F.col("ty"), F.col("tx")).alias("sid"),
        *(n for n in ("_n_levels",) if n in tiles.columns),
    ).filter(F.col("px").isNotNull())
    return src.mapInArrow(_block_fn(levels), _PIECE_SCHEMA)


def block_pieces_per_row(tiles: DataFrame, level: str, factor: str) -> DataFrame:
    """Partial block sums of every chunk at its own output ``level`` and ``factor`` columns.

    Rows may carry their own ``sid`` (pieces cut from chunks); otherwise it
    is the chunk's position.
    """
    sid = F.col("sid") if "sid" in tiles.columns else source_id(F.col("c"), F.col("ty"), F.col("tx"))
    src = tiles.select(
        *PLANE, "y0", "x0", "h", "w", "px", sid.alias("sid"),
        F.col(level).cast("int").alias("_level"), F.col(factor).cast("int").alias("_factor"),
    ).filter(F.col("px").isNotNull())
    return src.mapInArrow(_block_fn(None), _PIECE_SCHEMA)


def level_grid(grid: DataFrame, level: int, factor: int, mode: str) -> DataFrame:
    """The output grid of ``level``: sides floor (trim) or ceil (pad) of n / factor."""
    if mode == "trim":
        sy = F.floor(F.col("size_y") / factor).cast("int")
        sx = F.floor(F.col("size_x") / factor).cast("int")
    else:
        sy = ceil_div(F.col("size_y"), factor)
        sx = ceil_div(F.col("size_x"), factor)
    div = factor * factor if mode in ("trim", "pad") else 1
    return grid.select(
        "image_id", F.lit(level).alias("level"), "t", "c", "z",
        sy.alias("size_y"), sx.alias("size_x"), "chunk_h", "chunk_w", F.lit(div).cast("long").alias("div"),
    ).filter((F.col("size_y") > 0) & (F.col("size_x") > 0))


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def pyramid_trim(tiles: DataFrame, grid: DataFrame, num_levels: int = 4) -> DataFrame:
    """Levels 1..num_levels-1 of the trimmed pyramid, from level-0 ``tiles`` in one shuffle.

    ``grid`` holds the level-0 planes (PLANE, size_y, size_x, chunk_h, chunk_w).
    Each level k is ``floor(block sum / 4^k)`` over complete 2^k blocks.
    """
    if num_levels <= 1:
        return _empty_like(tiles)
    levels = [(k, 2 ** k) for k in range(1, num_levels)]
    pieces = block_pieces(tiles.filter(F.col("level") == 0), levels)
    grids = _union([level_grid(grid.filter(F.col("level") == 0), k, f, "trim") for k, f in levels])
    return place(pieces, grids)


def pyramid_trim_levels(tiles: DataFrame, grid: DataFrame, levels_per_plane: DataFrame, max_levels: int) -> DataFrame:
    """Trimmed levels 1..n-1 where n varies per slide (``levels_per_plane``: image_id, n_levels)."""
    g0 = grid.filter(F.col("level") == 0).join(levels_per_plane, "image_id")
    if max_levels <= 1:
        return _empty_like(tiles)
    levels = [(k, 2 ** k) for k in range(1, max_levels)]
    own = levels_per_plane.filter("n_levels > 1").select("image_id", F.col("n_levels").alias("_n_levels"))
    pieces = block_pieces(tiles.filter(F.col("level") == 0).join(own, "image_id"), levels)
    grids = _union([level_grid(g0.filter(F.col("n_levels") > k), k, f, "trim") for k, f in levels])
    return place(pieces, grids)


def downsample(tiles: DataFrame, grid: DataFrame, factor: int = 4) -> DataFrame:
    """One level straight from level 0 by ``factor`` block means; size ceil(n/factor)."""
    level = int(round(np.log2(factor)))
    pieces = block_pieces(tiles.filter(F.col("level") == 0), [(level, factor)])
    return place(pieces, level_grid(grid.filter(F.col("level") == 0), level, factor, "pad"))


def pad_step(tiles: DataFrame, grid: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Level ``level`` from the tiles of level ``level - 1``: floor(2x2 sum / 4), size ceil(n/2)."""
    prev = tiles.filter(F.col("level") == level - 1)
    pieces = block_pieces(prev, [(level, 2)])
    g = level_grid(grid.filter(F.col("level") == level - 1), level, 2, "pad")
    return place(pieces, g), g


def pyramid_pad(tiles: DataFrame, grid: DataFrame, num_levels: int = 4) -> DataFrame:
    """Levels 1..num_levels-1 of the zero-padded pyramid, each from the truncated level before it."""
    out = None
    current, g = tiles.filter(F.col("level") == 0), grid.filter(F.col("level") == 0)
    for level in range(1, num_levels):
        current, g = pad_step(current, g, level)
        out = current if out is None else out.unionByName(current)
    return out if out is not None else _empty_like(tiles)


def _empty_like(tiles: DataFrame) -> DataFrame:
    return tiles.limit(0)


def describe_pyramid(tiles: DataFrame) -> DataFrame:
    """Per slide and stored level: size, chunk size, level count and chunk count, from keys only."""
    from pyspark.sql import Window

    per_level = tiles.groupBy("image_id", "level").agg(
        F.max(F.col("y0") + F.col("h")).cast("int").alias("size_y"),
        F.max(F.col("x0") + F.col("w")).cast("int").alias("size_x"),
        F.max("h").cast("int").alias("tile_h"),
        F.max("w").cast("int").alias("tile_w"),
        F.count_distinct("t", "c", "z", "ty", "tx").alias("n_chunks"),
    )
    n_levels = F.count("level").over(Window.partitionBy("image_id")).cast("int")
    return per_level.select(
        "image_id", "level", "size_y", "size_x", "tile_h", "tile_w", n_levels.alias("n_levels"), "n_chunks"
    )

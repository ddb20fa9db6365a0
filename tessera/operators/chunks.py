"""Chunk bookkeeping: de-duplication, plane sizes and chunk grids.

Rules shared by the pixel operators:

* repeated rows of one chunk key are copies and count once;
* a chunk absent from the table, or one whose ``px`` is null, holds zeros;
* a plane's size is SizeY x SizeX of the first OME-XML image of its slide
  (level 0), else the extent of its chunks;
* output grids use the slide's declared chunk size from ``slide_headers``,
  else the largest chunk seen in the plane.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.metadata import ome_images
from tessera.schema import GEOMETRY, KEY, PLANE, TILE_COLUMNS

# Source ids pack (c, ty, tx) into one bigint: 21 bits for each grid index.
_TY_SHIFT = 1 << 21
_C_SHIFT = 1 << 42


def source_id(c: Column, ty: Column, tx: Column) -> Column:
    """A bigint naming one chunk inside a slide, level, t and z."""
    return c.cast("long") * _C_SHIFT + ty.cast("long") * _TY_SHIFT + tx.cast("long")


def distinct_chunks(tiles: DataFrame, most_broadcast: int = 100_000) -> DataFrame:
    """One row per chunk key.  Copies are identical, so any copy may be kept.

    Repeated keys are found without reading pixels.  Only their chunks are then shuffled, unless there are more
    than ``most_broadcast`` such keys.
    """
    keys = tiles.groupBy(*KEY).count().filter("count > 1").select(*(F.col(k).alias(f"_{k}") for k in KEY))
    repeated = keys.limit(most_broadcast + 1).collect()
    if not repeated:
        return tiles
    if len(repeated) > most_broadcast:
        return tiles.dropDuplicates(KEY)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY))
    repeated = F.broadcast(tiles.sparkSession.createDataFrame(repeated, keys.schema))
    return tiles.join(repeated, same, "left_anti").unionByName(tiles.join(repeated, same, "left_semi").dropDuplicates(KEY))


def chunk_index(tiles: DataFrame) -> DataFrame:
    """Distinct chunk keys with geometry and whether the pixels decode, without the pixels."""
    return (
        tiles.select(*KEY, *GEOMETRY, F.col("px").isNotNull().alias("has_px"))
        .groupBy(*KEY)
        .agg(*[F.max(g).alias(g) for g in GEOMETRY], F.max("has_px").alias("has_px"))
    )


def slide_geometry(headers: DataFrame) -> DataFrame:
    """Per slide: level-0 size from its OME-XML (may be null) and its declared chunk size."""
    sizes = ome_images(headers).select("image_id", F.col("size_y").alias("xml_size_y"), F.col("size_x").alias("xml_size_x"))
    return headers.select("image_id", "chunk_h", "chunk_w").join(sizes, "image_id", "left")


def plane_geometry(tiles: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per plane present in ``tiles``: size_y, size_x, chunk_h, chunk_w.

    Only key and geometry columns are read, never the pixels.
    """
    ext = tiles.groupBy(*PLANE).agg(
        F.max(F.col("y0") + F.col("h")).alias("ext_y"),
        F.max(F.col("x0") + F.col("w")).alias("ext_x"),
        F.max("h").alias("max_h"),
        F.max("w").alias("max_w"),
    )
    g = ext.join(slide_geometry(headers), "image_id", "left")
    level0 = F.col("level") == 0
    return g.select(
        *PLANE,
        F.coalesce(F.when(level0, F.col("xml_size_y")), F.col("ext_y")).cast("int").alias("size_y"),
        F.coalesce(F.when(level0, F.col("xml_size_x")), F.col("ext_x")).cast("int").alias("size_x"),
        F.coalesce(F.col("chunk_h"), F.col("max_h")).cast("int").alias("chunk_h"),
        F.coalesce(F.col("chunk_w"), F.col("max_w")).cast("int").alias("chunk_w"),
    )


def with_true_sizes(extents: DataFrame, sizes: DataFrame | None) -> DataFrame:
    """``extents`` (image_id, level, size_y, size_x of the chunks present) with the sizes in ``sizes`` where it has them.

    An image whose last rows or columns of chunks are absent is larger than its chunks show.
    """
    if sizes is None:
        return extents
    known = sizes.select("image_id", "level", F.col("size_y").alias("_size_y"), F.col("size_x").alias("_size_x"))
    out = extents.join(known, ["image_id", "level"], "left")
    return out.withColumns({n: F.coalesce(f"_{n}", n) for n in ("size_y", "size_x")}).drop("_size_y", "_size_x")


def ceil_div(a: Column, b: Column | int) -> Column:
    b = b if isinstance(b, Column) else F.lit(b)
    return F.floor((a + b - 1) / b).cast("int")


def grid_cells(grid: DataFrame) -> DataFrame:
    """Every chunk of every plane of ``grid`` (PLANE, size_y, size_x, chunk_h, chunk_w).

    Returns PLANE, ty, tx, y0, x0, h, w; edge chunks are smaller.
    """
    n_ty = ceil_div(F.col("size_y"), F.col("chunk_h"))
    n_tx = ceil_div(F.col("size_x"), F.col("chunk_w"))
    cells = (
        grid.filter((F.col("size_y") > 0) & (F.col("size_x") > 0))
        .withColumn("ty", F.explode(F.sequence(F.lit(0), n_ty - 1)))
        .withColumn("tx", F.explode(F.sequence(F.lit(0), n_tx - 1)))
    )
    y0 = F.col("ty") * F.col("chunk_h")
    x0 = F.col("tx") * F.col("chunk_w")
    return cells.select(
        *PLANE,
        "ty",
        "tx",
        y0.alias("y0"),
        x0.alias("x0"),
        F.least(F.col("chunk_h"), F.col("size_y") - y0).alias("h"),
        F.least(F.col("chunk_w"), F.col("size_x") - x0).alias("w"),
    )


def with_absent(tiles: DataFrame, grid: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """``tiles`` and, as zeros, every chunk of ``grid``'s planes that they lack.

    ``keys``: a table that has the same chunks, so that ``tiles`` needn't be computed for their keys.  Chunks
    of a slide that is mostly absent are made in many tasks, by bands of 16 rows of chunks.
    """
    absent = grid_cells(grid).join((tiles if keys is None else keys).select(*KEY), KEY, "left_anti")
    tasks = 4 * tiles.sparkSession.sparkContext.defaultParallelism
    absent = absent.repartition(tasks, "image_id", F.floor(F.col("ty") / 16))
    return tiles.select(*TILE_COLUMNS).unionByName(absent.withColumn("px", F.array_repeat(F.lit(0), F.col("h") * F.col("w"))))


def tile_columns(df: DataFrame) -> DataFrame:
    return df.select(*TILE_COLUMNS)


def slice_rect(vals: Column, stride: Column, r0: Column, c0: Column, nr: Column, nc: Column) -> Column:
    """Rows r0..r0+nr-1 and columns c0..c0+nc-1 of a row-major array with rows of ``stride``."""
    return F.flatten(
        F.transform(F.sequence(F.lit(0), nr - 1), lambda r: F.slice(vals, (r0 + r) * stride + c0 + 1, nc))
    )

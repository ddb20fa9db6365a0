"""Bringing image blocks of any declared axis layout to tile rows.

Readers hand out blocks as they are stored: one flat array per block with
a declared axis string such as ``YX``, ``CYX``, ``YXC`` (interleaved),
``ZCYX``, ``TZCYX`` or ``TCZYX`` and a matching shape.  ``normalize_axes``
explodes every (t, c, z) index present in a block and gathers its Y x X
plane with stride arithmetic in a JVM ``transform``, so no block reaches
Python.  Axes missing from the layout have size 1 and index 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schema import TILE_COLUMNS

LAYOUTS = ("YX", "CYX", "YXC", "ZCYX", "TZCYX", "TCZYX")


def _pos(axes: Column, letter: str) -> Column:
    """1-based position of an axis letter in the layout, 0 if absent."""
    return F.instr(axes, letter)


def _size(axes: Column, shape: Column, letter: str) -> Column:
    p = _pos(axes, letter)
    return F.when(p > 0, F.element_at(shape, p)).otherwise(F.lit(1))


def _stride(axes: Column, shape: Column, letter: str) -> Column:
    """Elements between neighbours along the axis in a row-major array (0 when the axis is absent)."""
    p = _pos(axes, letter)
    rest = F.slice(shape, F.greatest(p + 1, F.lit(1)), F.size(shape))
    prod = F.aggregate(rest, F.lit(1).cast("long"), lambda acc, v: acc * v.cast("long"))
    return F.when(p == F.size(shape), F.lit(1).cast("long")).when(p > 0, prod).otherwise(F.lit(0).cast("long"))


def normalize_axes(blocks: DataFrame) -> DataFrame:
    """Tile rows from blocks (image_id, level, ty, tx, y0, x0, axes, shape, values[, t0, c0, z0]).

    ``axes`` is one of ``LAYOUTS`` (checked: an unknown layout raises at run
    time); ``shape`` lists the block's size along each axis in that order;
    ``values`` is the row-major array.  ``t0``, ``c0``, ``z0`` place a block
    along axes its layout lacks (a ``CYX`` block of time point 1 has
    ``t0 = 1``) and default to 0.  Returns one tile row per (t, c, z) index
    of each block.
    """
    axes, shape = F.upper(F.col("axes")), F.col("shape")
    offsets = [(F.col(n) if n in blocks.columns else F.lit(0)).cast("int").alias(n) for n in ("t0", "c0", "z0")]
    b = blocks.select(
        "image_id", "level", "ty", "tx", "y0", "x0", "values", *offsets,
        F.when(axes.isin(*LAYOUTS) & (F.length(axes) == F.size(shape)), axes)
        .otherwise(F.raise_error(F.concat(F.lit("unsupported axis layout: "), F.coalesce(axes, F.lit("null")))))
        .alias("_axes"),
        shape.alias("_shape"),
    )
    a, s = F.col("_axes"), F.col("_shape")
    dims = {k: (_size(a, s, k), _stride(a, s, k)) for k in "TCZYX"}
    b = b.select(
        "*",
        *[dims[k][0].alias(f"_n{k}") for k in "TCZYX"],
        *[dims[k][1].alias(f"_s{k}") for k in "TCZYX"],
    )
    for k in ("t", "c", "z"):
        b = b.withColumn(f"_{k}", F.explode(F.sequence(F.lit(0), F.col(f"_n{k.upper()}") - 1)))
    base = F.col("_t").cast("long") * F.col("_sT") + F.col("_c") * F.col("_sC") + F.col("_z") * F.col("_sZ")
    h, w = F.col("_nY"), F.col("_nX")
    px = F.transform(
        F.sequence(F.lit(0), h * w - 1),
        lambda i: F.element_at(
            F.col("values"),
            (base + F.floor(i / w) * F.col("_sY") + (i % w) * F.col("_sX") + 1).cast("int"),
        ),
    )
    return b.select(
        "image_id", "level", (F.col("_t") + F.col("t0")).alias("t"), (F.col("_c") + F.col("c0")).alias("c"),
        (F.col("_z") + F.col("z0")).alias("z"), "ty", "tx", "y0", "x0",
        h.cast("int").alias("h"), w.cast("int").alias("w"), px.alias("px"),
    ).select(*TILE_COLUMNS)

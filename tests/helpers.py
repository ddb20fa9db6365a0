"""Building tile tables from whole NumPy planes, and back."""

import numpy as np
from pyspark.sql import functions as F

from tessera.schema import TILE_SCHEMA


def tile_rows(image_id, plane, ch, cw, c=0, t=0, z=0, level=0, drop=(), null=(), copy=()):
    """Rows of ``plane`` cut into ch x cw chunks; positions in ``drop`` are left out,
    those in ``null`` get null pixels and those in ``copy`` arrive twice."""
    ny, nx = plane.shape
    rows = []
    for ty in range(-(-ny // ch)):
        for tx in range(-(-nx // cw)):
            if (ty, tx) in drop:
                continue
            y0, x0 = ty * ch, tx * cw
            block = plane[y0:y0 + ch, x0:x0 + cw]
            h, w = block.shape
            px = None if (ty, tx) in null else [int(v) for v in block.ravel()]
            row = (image_id, level, t, c, z, ty, tx, y0, x0, h, w, px)
            rows.append(row)
            if (ty, tx) in copy:
                rows.append(row)
    return rows


def tiles_df(spark, rows):
    return spark.createDataFrame(rows, TILE_SCHEMA)


def grid_df(spark, planes):
    """planes: list of (image_id, level, t, c, z, size_y, size_x, chunk_h, chunk_w)."""
    return spark.createDataFrame(
        planes, "image_id string, level int, t int, c int, z int, size_y int, size_x int, chunk_h int, chunk_w int")


def assemble(df, image_id, shape, c=0, t=0, z=0, level=0):
    """The whole plane from tile rows (absent chunks zero)."""
    out = np.zeros(shape, dtype=np.int64)
    rows = df.filter((F.col("image_id") == image_id) & (F.col("c") == c) & (F.col("t") == t)
                     & (F.col("z") == z) & (F.col("level") == level)).collect()
    for r in rows:
        if r.px is not None:
            out[r.y0:r.y0 + r.h, r.x0:r.x0 + r.w] = np.asarray(r.px).reshape(r.h, r.w)
    return out, rows

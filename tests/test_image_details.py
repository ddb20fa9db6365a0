"""Images larger than their chunks show, other byte orders, and null chunks."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import stats

from helpers import grid_df, tile_rows, tiles_df

SIZES = "image_id string, level int, size_y int, size_x int"


def _partial(spark):
    """A 100 x 130 image of two channels: the last row of chunks is absent, and so is all of channel 1."""
    plane = np.arange(13000).reshape(100, 130)
    return plane, tiles_df(spark, tile_rows("s", plane, 64, 64, drop={(1, 0), (1, 1), (1, 2)})), spark.createDataFrame([("s", 0, 100, 130)], SIZES)


def test_null_chunks_stretch_as_zeros(spark):
    plane = np.full((2, 4), 10)
    tiles = tiles_df(spark, tile_rows("s", plane, 2, 2, null={(0, 1)}))
    grid = grid_df(spark, [("s", 0, 0, 0, 0, 2, 4, 2, 2)])
    got = {r.tx: list(r.px) for r in stats.stretch_uint8(tiles, grid).collect()}
    assert got == {0: [255] * 4, 1: [0] * 4}

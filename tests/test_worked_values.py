"""Small hand-worked examples for the pixel, region, report and colour rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assemble, grid_df, tile_rows, tiles_df
from tessera.operators import pyramid, regions, reports, stats

M = np.array([[10, 20, 30], [40, 50, 60], [70, 80, 90]])


def _plane_tiles(spark, plane, ch=2, cw=2, image_id="m"):
    tiles = tiles_df(spark, tile_rows(image_id, plane, ch, cw))
    grid = grid_df(spark, [(image_id, 0, 0, 0, 0, plane.shape[0], plane.shape[1], ch, cw)])
    return tiles, grid


@pytest.mark.parametrize("ch,cw", [(2, 2), (1, 3), (3, 3)])
def test_pyramid_pad_and_trim(spark, ch, cw):
    tiles, grid = _plane_tiles(spark, M, ch, cw)
    pad = pyramid.pyramid_pad(tiles, grid, 2)
    trim = pyramid.pyramid_trim(tiles, grid, 2)
    assert assemble(pad, "m", (2, 2), level=1)[0].tolist() == [[30, 22], [37, 22]]
    assert assemble(trim, "m", (1, 1), level=1)[0].tolist() == [[30]]


def test_pad_and_trim_differ_at_level_two(spark):
    p = np.array([[3, 0, 3, 0], [0, 0, 0, 0], [3, 0, 7, 0], [0, 0, 0, 0]])
    tiles, grid = _plane_tiles(spark, p, 2, 2)
    pad = pyramid.pyramid_pad(tiles, grid, 3)
    trim = pyramid.pyramid_trim(tiles, grid, 3)
    assert assemble(pad, "m", (2, 2), level=1)[0].tolist() == [[0, 0], [0, 1]]
    assert assemble(trim, "m", (2, 2), level=1)[0].tolist() == [[0, 0], [0, 1]]
    assert assemble(pad, "m", (1, 1), level=2)[0].tolist() == [[0]]
    assert assemble(trim, "m", (1, 1), level=2)[0].tolist() == [[1]]


def test_contrast_limits_exact_percentiles(spark):
    tiles, grid = _plane_tiles(spark, M, 2, 2)
    row = stats.contrast_limits(tiles, grid, 0.01, 0.995).first()
    assert round(row.lo, 6) == 10.8 and round(row.hi, 6) == 89.6


def test_contrast_limits_count_absent_chunks_as_zero(spark):
    rows = tile_rows("m", M, 2, 2, drop={(1, 1)})
    tiles = tiles_df(spark, rows)
    grid = grid_df(spark, [("m", 0, 0, 0, 0, 3, 3, 2, 2)])
    row = stats.contrast_limits(tiles, grid, 0.0, 1.0).first()
    assert (row.lo, row.hi) == (0.0, 80.0)


def test_sync_contrast(spark):
    a = spark.createDataFrame([("s", 0, 10.0, 100.0)], "image_id string, c int, lo double, hi double")
    b = spark.createDataFrame([("s", 0, 20.0, 150.0)], "image_id string, c int, lo double, hi double")
    u = stats.sync_contrast(a, b, "union").first()
    i = stats.sync_contrast(a, b, "intersection").first()
    assert (u.lo, u.hi, u.inverted) == (10.0, 150.0, False)
    assert (i.lo, i.hi, i.inverted) == (20.0, 100.0, False)


def _row_tiles(spark, values):
    return tiles_df(spark, [("r", 0, 0, 0, 0, 0, 0, 0, 0, 1, len(values), values)])


def test_rescale_minmax(spark):
    out = stats.rescale_minmax(_row_tiles(spark, [10, 20, 40])).first().px
    assert out == [0, 21845, 65535]


def test_stretch_uint8(spark):
    tiles, grid = _plane_tiles(spark, M, 2, 2)
    lim = stats.display_limits(tiles, grid, 0.95).first()
    assert (lim.lo, lim.hi) == (10.0, 86.0)
    out = stats.stretch_uint8(tiles, grid, 0.95)
    assert assemble(out, "m", (3, 3))[0].tolist() == [[0, 33, 67], [100, 134, 167], [201, 234, 255]]


def test_clamp_regions(spark):
    r = spark.createDataFrame([("s", "region_001", 1, -3, 4, 20, 40), ("s", "region_002", 2, 15, 18, 0, 5)],
                              "image_id string, region_id string, region_index int, ymin int, ymax int, xmin int, xmax int")
    sizes = spark.createDataFrame([("s", 15, 25)], "image_id string, size_y int, size_x int")
    out = [tuple(x) for x in regions.clamp_regions(r, sizes).collect()]
    assert out == [("s", "region_001", 1, 0, 4, 20, 25)]


def test_shapes_to_regions(spark):
    shapes = spark.createDataFrame(
        [("s", 0, 3, [(-0.3, 1.9), (2.6, 4.2)]), ("s", 0, 3, [(-0.3, 1.9), (2.6, 4.2)])],
        "image_id string, shape_pos int, display_level int, vertices array<struct<y:double,x:double>>")
    out = [tuple(x) for x in regions.shapes_to_regions(shapes).collect()]
    assert out == [("s", "region_001", 1, -2, 20, 15, 33)]


def test_series_metadata_types(spark):
    # A made-up scanner report for the test: preamble, two blocks, a repeated key and a repeated block.
    report = "\r\n".join([
        "Checking file format", "Series #2 :", "\tA = TRUE", "\tB = -3", "\tC = 0.5", "\tD = 1e3", "\tE = yes",
        "\tF = a = b", "\tB = 7", "-----", "Series #0 :", "\tA = 1", "Series #2 :", "\tA = TRUE", "\tB = -3",
        "\tC = 0.5", "\tD = 1e3", "\tE = yes", "\tF = a = b", "\tB = 8"])
    df = spark.createDataFrame([("/x/a.vsi", report)], "path string, report string")
    got = {r.key: (r.value, r.value_type) for r in reports.series_metadata(df, 2).collect()}
    assert got == {"A": ("TRUE", "boolean"), "B": ("8", "long"), "C": ("0.5", "double"), "D": ("1e3", "string"),
                   "E": ("yes", "string"), "F": ("a = b", "string")}

"""Corrected slides hold every chunk of every plane, as rows, in the written table and in the written images."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import catalog, chunks, pyramid

from helpers import grid_df, tile_rows, tiles_df


def test_every_problem_of_a_group_sheet_has_a_row(spark):
    files = spark.createDataFrame([(f"/c/{n}.ome.tiff",) for n in ("a", "b", "x/c")], "path string")
    sheet = spark.createDataFrame([("a.ome.tiff", g) for g in ("g1", "g2", " ")], "file_name string, subfolder string")
    got = catalog.organize_groups(files, sheet, "/c").collect()
    assert sorted((r.path, r.problem, r.target) for r in got) == [
        ("/c/a.ome.tiff", "blank", None), ("/c/a.ome.tiff", "conflict", None), ("/c/b.ome.tiff", "unassigned", None), ("/c/x/c.ome.tiff", "nested", None)]


def test_coarse_levels_cost_no_more_than_their_chunks():
    y0, x0, sums = pyramid.block_sums(np.ones((64, 64), np.int32), 2 ** 17 - 32, 64, 2 ** 17)
    assert (y0, x0) == (0, 0) and sums.tolist() == [[32 * 64], [32 * 64]]


def test_absent_chunks_of_one_slide_are_made_in_many_tasks(spark):
    tiles = tiles_df(spark, tile_rows("a", np.ones((1280, 12), int), 4, 4, drop={(y, x) for y in range(320) for x in range(3)} - {(0, 0)}))
    full = chunks.with_absent(tiles, grid_df(spark, [("a", 0, 0, 0, 0, 1280, 12, 4, 4)]))
    assert full.count() == 960 and full.select("ty", "tx").distinct().count() == 960
    assert full.filter("px[0] = 0").select(F.spark_partition_id()).distinct().count() > 4

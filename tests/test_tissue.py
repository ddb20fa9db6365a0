"""Proposed and measured regions against whole planes."""

import numpy as np
import pytest

from tessera.operators import tissue

from helpers import tile_rows, tiles_df


def flooded(mask):
    """ymin, ymax, xmin, xmax and size of every piece, by their first pixel."""
    left, out = mask.copy(), []
    for y, x in np.argwhere(mask):
        if left[y, x]:
            todo, own = [(y, x)], []
            left[y, x] = False
            while todo:
                j, i = todo.pop()
                own.append((j, i))
                for b, a in ((j + dj, i + di) for dj in (-1, 0, 1) for di in (-1, 0, 1)):
                    if 0 <= b < mask.shape[0] and 0 <= a < mask.shape[1] and left[b, a]:
                        left[b, a] = False
                        todo.append((b, a))
            ys, xs = np.array(own).T
            out.append((ys.min(), ys.max() + 1, xs.min(), xs.max() + 1, len(own)))
    return out


def threshold(plane):
    values = np.unique(plane)

    def apart(v):
        low, high = plane[plane <= v], plane[plane > v]
        return len(low) * len(high) * (low.mean() - high.mean()) ** 2

    return max(values[:-1], key=lambda v: (round(apart(v), 3), -v))


@pytest.fixture(scope="module")
def slides(spark, tmp_path_factory):
    """Slides made up for the test: a spiral over all chunks with specks around it, a flat one, and one too narrow for level 3."""
    root = tmp_path_factory.mktemp("slides")
    rng = np.random.default_rng(2)
    small = np.zeros((60, 66), int)
    for k in range(0, 28, 4):  # a spiral of bars, one pixel wide
        small[k, k:66 - k], small[k:60 - k, 65 - k], small[59 - k, k + 4:66 - k], small[k + 4:60 - k, k + 4] = 700, 700, 700, 700
    small[rng.random(small.shape) < 0.03] = 800
    big = np.kron(small, np.ones((8, 8), int)) + rng.integers(0, 50, (480, 528))
    planes = {("a", 0): np.pad(big // 3, ((0, 5), (0, 3))), ("a", 1): np.pad(big - big // 3, ((0, 5), (0, 3))), ("flat", 0): np.full((40, 40), 9), ("thin", 0): np.full((40, 5), 9)}
    rows = [r for (name, c), p in planes.items() for r in tile_rows(name, p, 16, 24, c=c, copy=[(0, 0), (2, 1)], drop=[(1, 1)] if name == "a" else [])]
    for (name, _), p in planes.items():
        if name == "a":
            p[16:32, 24:48] = 0
    tiles_df(spark, rows).write.parquet(f"{root}/slide_tiles.parquet")
    headers = [(n, f"/s/{n}", "ome-zarr", 2, "TCZYX", 16, 24, f'<OME><Image><Pixels SizeX="{x}" SizeY="{y}" PhysicalSizeX="0.5" PhysicalSizeY="0.25" '
                f'PhysicalSizeXUnit="{u}"><Channel Name="DAPI"/></Pixels></Image></OME>') for n, y, x, u in (("a", 485, 531, "Âµm"), ("flat", 40, 40, "mm"), ("thin", 40, 5, "µm"))]
    spark.createDataFrame(headers, "image_id string, path string, format string, series int, axes string, chunk_h int, chunk_w int, ome_xml string") \
        .write.parquet(f"{root}/slide_headers.parquet")
    boxes = {("a", 1): (10, 300, 20, 77), ("a", 2): (30, 31, 40, 41), ("a", 3): (-5, 60, 500, 900), ("flat", 1): (0, 40, 0, 40)}
    spark.createDataFrame([(f"/x/{n}/region_{k:03}.json", '{"index": %d, "ymin": %d, "ymax": %d, "xmin": %d, "xmax": %d}' % (k, *b)) for (n, k), b in boxes.items()],
                          "file_path string, content string").write.parquet(f"{root}/region_files.parquet")
    return str(root), planes, boxes


def test_thresholds_are_exact():
    rng = np.random.default_rng(5)
    for _ in range(50):
        plane = rng.integers(0, rng.integers(2, 40), 60) * 1000
        values, counts = np.unique(plane, return_counts=True)
        assert tissue.best_threshold(values, counts) == threshold(plane) if len(values) > 1 else tissue.best_threshold(values, counts) is None
    # Two thresholds are equally good.
    assert tissue.best_threshold(np.array([0, 1, 2]), np.array([5, 3, 5])) == 0


def test_chunks_without_tissue_are_left_out_of_the_search(spark):
    plane = np.zeros((40, 40), int)
    plane[3, 3] = 9
    limits = spark.createDataFrame([("a", 5)], "image_id string, threshold long")
    sizes = spark.createDataFrame([("a", 40)], "image_id string, size_x int")
    assert tissue._located(tiles_df(spark, tile_rows("a", plane, 8, 8)), sizes, limits).count() == 1

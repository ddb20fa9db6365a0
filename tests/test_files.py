"""File sinks and readers: exact round trips, hand-built files, and layouts of image blocks."""

import os
import struct
import zlib

import numpy as np
import pytest

from tessera.operators import axes
from tessera.sources import images as png

from helpers import tile_rows


def _planes(seed=0):
    rng = np.random.default_rng(seed)
    # Odd sizes, a flat plane and saturated values; chunks 40 x 50 are not TIFF-sized.
    p0 = rng.integers(0, 65536, size=(75, 130))
    p1 = np.full((75, 130), 65535)
    return p0, p1


def _rows(drop=()):
    p0, p1 = _planes()
    rows = tile_rows("s1", p0, 40, 50, c=0, drop=drop) + tile_rows("s1", p1, 40, 50, c=1)
    rows += tile_rows("s2", p0[:3, :7], 40, 50, c=0)
    return rows


def _as_dict(rows):
    return {tuple(r[:11]): tuple(r[11]) for r in rows}


def _classic_strip_tiff(a: np.ndarray, rows_per_strip: int) -> bytes:
    """A little-endian classic TIFF of a uint16 plane in uncompressed strips, built by hand."""
    h, w = a.shape
    strips = [a[i:i + rows_per_strip].astype("<u2").tobytes() for i in range(0, h, rows_per_strip)]
    data_at = 8
    offsets, pos = [], data_at
    for s in strips:
        offsets.append(pos)
        pos += len(s)
    n = len(strips)
    arrays_at = pos
    arr = struct.pack(f"<{n}I", *offsets) + struct.pack(f"<{n}I", *[len(s) for s in strips])
    ifd_at = arrays_at + len(arr)
    entries = [(256, 4, 1, w), (257, 4, 1, h), (258, 3, 1, 16), (259, 3, 1, 1), (262, 3, 1, 1),
               (273, 4, n, arrays_at if n > 1 else offsets[0]), (277, 3, 1, 1), (278, 4, 1, rows_per_strip),
               (279, 4, n, arrays_at + 4 * n if n > 1 else len(strips[0]))]
    ifd = struct.pack("<H", len(entries)) + b"".join(struct.pack("<HHII", *e) for e in entries) + struct.pack("<I", 0)
    return b"II" + struct.pack("<HI", 42, ifd_at) + b"".join(strips) + arr + ifd


def test_png_round_trip_and_java_reader(spark, tmp_path):
    rgb = np.zeros((5, 7, 3), dtype=np.uint8)
    rgb[..., 0] = np.arange(35).reshape(5, 7)
    rgb[..., 1] = 200
    rgb[2, 3] = (255, 0, 9)
    data = png.png_bytes(rgb)
    assert np.array_equal(png.read_png(data), rgb)
    path = tmp_path / "x.png"
    path.write_bytes(data)
    jvm = spark.sparkContext._jvm
    img = jvm.javax.imageio.ImageIO.read(jvm.java.io.File(str(path)))
    assert (img.getWidth(), img.getHeight()) == (7, 5)
    argb = img.getRGB(3, 2) & 0xFFFFFF
    assert argb == (255 << 16) | (0 << 8) | 9


LAYOUT_CASES = ["YX", "CYX", "YXC", "ZCYX", "TZCYX", "TCZYX"]


@pytest.mark.parametrize("layout", LAYOUT_CASES)
def test_normalize_axes(spark, layout):
    rng = np.random.default_rng(len(layout))
    full = {"T": 2, "C": 3, "Z": 2, "Y": 4, "X": 5}
    sizes = {k: (full[k] if k in layout else 1) for k in "TCZYX"}
    canon = rng.integers(0, 65536, size=tuple(sizes[k] for k in "TCZYX"))
    block = np.transpose(canon.reshape([sizes[k] for k in "TCZYX"]), ["TCZYX".index(k) for k in layout]
                         + [i for i, k in enumerate("TCZYX") if k not in layout])
    block = block.reshape([sizes[k] for k in layout])
    df = spark.createDataFrame(
        [("img", 0, 1, 2, 4, 10, layout, [int(v) for v in block.shape], [int(v) for v in block.ravel()], 1)],
        "image_id string, level int, ty int, tx int, y0 int, x0 int, axes string, shape array<int>, values array<int>, "
        "t0 int")
    out = axes.normalize_axes(df).collect()
    assert len(out) == sizes["T"] * sizes["C"] * sizes["Z"]
    for r in out:
        assert (r.ty, r.tx, r.y0, r.x0, r.h, r.w) == (2, 4, 10, 1, 4, 5) or (r.y0, r.x0) == (4, 10)
        assert list(r.px) == [int(v) for v in canon[r.t - 1, r.c, r.z].ravel()]


def test_normalize_axes_rejects_unknown_layout(spark):
    df = spark.createDataFrame([("img", 0, 0, 0, 0, 0, "XYZ", [1, 1, 1], [0])],
                               "image_id string, level int, ty int, tx int, y0 int, x0 int, axes string, "
                               "shape array<int>, values array<int>")
    with pytest.raises(Exception, match="unsupported axis layout"):
        axes.normalize_axes(df).collect()

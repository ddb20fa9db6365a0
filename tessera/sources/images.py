"""PNG encoding and decoding of 8-bit RGB images, written by the tasks that hold them.

The encoder writes truecolour 8-bit PNGs (colour type 2) with filter 0 on
every scanline and a zlib stream split into IDAT chunks.  The decoder reads
what the encoder writes (and any non-interlaced 8-bit RGB PNG), so files
round-trip.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.files import write_bytes

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_IDAT_SIZE = 1 << 20


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def unpack_rgb(packed: np.ndarray) -> np.ndarray:
    """(h, w) r*65536+g*256+b values to an (h, w, 3) uint8 array."""
    p = packed.astype(np.int64)
    return np.stack([(p >> 16) & 255, (p >> 8) & 255, p & 255], axis=-1).astype(np.uint8)


def png_bytes(rgb: np.ndarray) -> bytes:
    """An 8-bit RGB PNG of an (h, w, 3) uint8 array."""
    h, w, _ = rgb.shape
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), rgb.reshape(h, w * 3)], axis=1).tobytes()
    comp = zlib.compress(raw, 6)
    out = [PNG_SIGNATURE, _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))]
    for i in range(0, max(len(comp), 1), _IDAT_SIZE):
        out.append(_chunk(b"IDAT", comp[i:i + _IDAT_SIZE]))
    out.append(_chunk(b"IEND", b""))
    return b"".join(out)


def _paeth(a, b, c):
    p = a + b - c
    pa_, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return np.where((pa_ <= pb) & (pa_ <= pc), a, np.where(pb <= pc, b, c))


def read_png(data: bytes) -> np.ndarray:
    """An (h, w, 3) uint8 array from a non-interlaced 8-bit RGB PNG."""
    if data[:8] != PNG_SIGNATURE:
        raise ValueError("not a PNG file")
    pos, idat = 8, []
    w = h = None
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if kind == b"IHDR":
            w, h, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", body)
            if depth != 8 or ctype != 2 or interlace != 0:
                raise ValueError("only non-interlaced 8-bit RGB PNGs are read")
        elif kind == b"IDAT":
            idat.append(body)
        pos += 12 + n
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8).reshape(h, 1 + w * 3)
    out = np.zeros((h, w * 3), dtype=np.int32)
    prev = np.zeros(w * 3, dtype=np.int32)
    for y in range(h):
        f, line = raw[y, 0], raw[y, 1:].astype(np.int32)
        if f == 0:
            cur = line
        elif f == 2:
            cur = (line + prev) & 255
        else:
            cur = np.zeros(w * 3, dtype=np.int32)
            for x in range(w * 3):
                left = cur[x - 3] if x >= 3 else 0
                up = prev[x]
                ul = prev[x - 3] if x >= 3 else 0
                pred = {1: left, 3: (left + up) // 2, 4: int(_paeth(np.int32(left), np.int32(up), np.int32(ul)))}[int(f)]
                cur[x] = (line[x] + pred) & 255
        out[y] = cur
        prev = cur
    return out.reshape(h, w, 3).astype(np.uint8)


def write_png(images: DataFrame, out_root: str) -> int:
    """Write one PNG per row (image_id, size_y, size_x, rgb packed) as ``<out_root>/<image_id>.png``.

    Encoding and writing run in the task that holds the row; returns the
    number of files written.
    """
    root = out_root.rstrip("/")

    def fn(batches):
        for batch in batches:
            ids = batch.column("image_id").to_pylist()
            ys = batch.column("size_y").to_pylist()
            xs = batch.column("size_x").to_pylist()
            rgbs = batch.column("rgb")
            n = 0
            for i, image_id in enumerate(ids):
                vals = rgbs[i].values
                if vals is None or ys[i] is None:
                    continue
                packed = vals.to_numpy(zero_copy_only=False).reshape(ys[i], xs[i])
                write_bytes(f"{root}/{image_id}.png", png_bytes(unpack_rgb(packed)))
                n += 1
            yield pa.RecordBatch.from_pydict({"n": [n]})

    res = images.select("image_id", "size_y", "size_x", "rgb").mapInArrow(fn, "n long").agg(F.sum("n")).first()[0]
    return int(res or 0)


def write_png_files(images: DataFrame, out_root: str) -> DataFrame:
    """Write one PNG per row (image_id, size_y, size_x, rgb packed) as ``<out_root>/<image_id>.png``.

    Runs once, when called; returns image_id, path, n_bytes, size_y,
    size_x of every written file, kept as Parquet under ``out_root``.
    """
    from tessera.sources.files import materialize

    root = out_root.rstrip("/")
    schema = pa.schema([pa.field("image_id", pa.string()), pa.field("path", pa.string()),
                        pa.field("n_bytes", pa.int64()), pa.field("size_y", pa.int32()), pa.field("size_x", pa.int32())])

    def fn(batches):
        for batch in batches:
            out = {n: [] for n in schema.names}
            ids = batch.column("image_id").to_pylist()
            ys = batch.column("size_y").to_pylist()
            xs = batch.column("size_x").to_pylist()
            rgbs = batch.column("rgb")
            for i, image_id in enumerate(ids):
                vals = rgbs[i].values
                if vals is None or ys[i] is None:
                    continue
                packed = vals.to_numpy(zero_copy_only=False).reshape(ys[i], xs[i])
                data = png_bytes(unpack_rgb(packed))
                path = f"{root}/{image_id}.png"
                write_bytes(path, data)
                for n, v in zip(schema.names, (image_id, path, len(data), ys[i], xs[i])):
                    out[n].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    written = images.select("image_id", "size_y", "size_x", "rgb").mapInArrow(
        fn, "image_id string, path string, n_bytes long, size_y int, size_x int")
    return materialize(written, f"{root}/_written")

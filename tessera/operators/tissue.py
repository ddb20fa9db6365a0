"""Pieces of tissue on whole slides: a threshold that splits two brightness classes, and what touches above it.

Pieces are found inside every chunk first.  Pixels at chunk borders then tell which of these parts touch, and
parts are united over the whole slide, so that a piece may reach over any number of chunks while no task holds
more than one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import components
from tessera.session import checkpointed


def best_threshold(values: np.ndarray, counts: np.ndarray) -> int | None:
    """The value v that maximises n0 n1 (m0 - m1)^2, the classes being values up to v and above; the smallest of several.

    ``values`` rise and are distinct.  One value alone has no threshold.
    """
    if len(values) < 2:
        return None
    n = np.cumsum(counts.astype(object))
    s = np.cumsum(values.astype(object) * counts.astype(object))
    # n0 n1 (s0 / n0 - s1 / n1)^2 is apart^2 / below, in whole numbers.
    apart, below = s[:-1] * n[-1] - s[-1] * n[:-1], n[:-1] * (n[-1] - n[:-1])
    rough = apart.astype(float) ** 2 / below.astype(float)
    near = np.flatnonzero(rough >= rough.max() * (1 - 1e-9))
    best = near[0]
    for k in near[1:]:
        if apart[k] ** 2 * below[best] > apart[best] ** 2 * below[k]:
            best = k
    return int(values[best])


def thresholds(histogram: DataFrame) -> DataFrame:
    """image_id and threshold of images with at least two values; ``histogram`` has image_id, v and n."""

    def fn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("v")
        found = best_threshold(rows["v"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame([(rows["image_id"].iloc[0], found)] if found is not None else [], columns=["image_id", "threshold"])

    return histogram.groupBy("image_id").applyInPandas(fn, "image_id string, threshold long")


def touching_runs(mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """row, begin, end and part of every run of set pixels; runs that touch by side or corner share a part, their first run's number."""
    edge = np.diff(np.pad(mask.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, begin = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    stride = mask.shape[1] + 2
    # In the next row, those that end at or after a run's begin and begin at or before its end.
    first = np.searchsorted(row * stride + end, (row + 1) * stride + begin, side="left")
    size = np.maximum(np.searchsorted(row * stride + begin, (row + 1) * stride + end, side="right") - first, 0)
    above = np.repeat(np.arange(len(row)), size)
    below = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
    part = np.arange(len(row))
    while (part[above] != part[below]).any():
        a, b = part[above], part[below]
        np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
        while (part[part] != part).any():
            part = part[part]
    return row, begin, end, part


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, arrays as NumPy ones."""
    lists = {f.name: batch.column(f.name) for f in batch.schema if pa.types.is_list(f.type)}
    parts = {name: (column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)) for name, column in lists.items()}
    for i, row in enumerate(batch.select([n for n in batch.schema.names if n not in lists]).to_pylist()):
        yield row | {name: values[ends[i]:ends[i + 1]] for name, (ends, values) in parts.items()}


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every chunk: its parts (kind 0), their pixels at its border (1), and the pixels beyond it that would touch them (2)."""
    for batch in batches:
        for r in _records(batch):
            h, w = r["h"], r["w"]
            mask = np.asarray(r["px"]).reshape(h, w) > r["threshold"]
            row, begin, end, part = touching_runs(mask)
            if not len(row):
                continue
            heads, own = np.unique(part, return_inverse=True)
            node = (r["y0"] + row[heads]) * r["size_x"] + r["x0"] + begin[heads]
            box = np.zeros((len(heads), 5), np.int64)
            box[:, :4] = 1 << 40, -1, 1 << 40, -1
            for k, (at, values) in enumerate(((np.minimum, row), (np.maximum, row + 1), (np.minimum, begin), (np.maximum, end))):
                at.at(box[:, k], own, values)
            np.add.at(box[:, 4], own, end - begin)
            box[:, :2] += r["y0"]
            box[:, 2:4] += r["x0"]
            label = np.zeros((h + 2, w + 2), np.int64)
            label[1:-1, 1:-1][mask] = np.repeat(own, end - begin) + 1
            inner = np.zeros((h + 2, w + 2), bool)
            inner[1:-1, 1:-1] = True
            rim = inner.copy()
            rim[2:-2, 2:-2] = False
            y, x = np.nonzero(rim & (label > 0))
            near = [(y + dy, x + dx, label[y, x]) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
            ny, nx, of = (np.concatenate(v) for v in zip(*near))
            # Only forward, so that every pair of chunks is joined once.
            out = ~inner[ny, nx] & ((ny > h) | ((nx > w) & (ny > 0)))
            beyond = np.unique(np.stack([ny[out], nx[out], of[out]]), axis=1)
            rows = [(0, node, *box.T), *((kind, node[v - 1], r["y0"] + ys - 1, 0 * v, r["x0"] + xs - 1, 0 * v, 0 * v)
                                         for kind, (ys, xs, v) in ((1, (y, x, label[y, x])), (2, beyond)))]
            columns = [np.concatenate([np.broadcast_to(part[k], len(part[1])) for part in rows]).astype(np.int64) for k in range(7)]
            yield pa.RecordBatch.from_arrays([pa.array([r["image_id"]] * len(columns[0])), *map(pa.array, columns)],
                                             ["image_id", "kind", "node", "ymin", "ymax", "xmin", "xmax", "n_px"])


def _located(tiles: DataFrame, sizes: DataFrame, limits: DataFrame) -> DataFrame:
    """The chunks that show anything above their image's threshold, with it and the image's width."""
    return tiles.join(sizes.select("image_id", "size_x"), "image_id").join(limits, "image_id").filter(F.array_max("px") > F.col("threshold")).select(
        "image_id", "ty", "tx", "y0", "x0", "h", "w", "px", "size_x", "threshold")


def _numbered(tiles: DataFrame, sizes: DataFrame, limits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parts of all chunks as ``_parts`` finds them, and image_id, node, first and number of each part's piece."""
    found = checkpointed(_located(tiles, sizes, limits).mapInArrow(
        _parts, "image_id string, kind long, node long, ymin long, ymax long, xmin long, xmax long, n_px long"))
    node = F.struct("image_id", "node")
    place = ["image_id", "ymin", "xmin"]
    links = found.filter("kind = 1").select(*place, node.alias("a")).join(found.filter("kind = 2").select(*place, node.alias("b")), place).select("a", "b")
    roots = components(links).select(F.col("node.image_id").alias("image_id"), F.col("node.node").alias("node"), F.col("root.node").alias("root"))
    found = found.filter("kind = 0")
    pieces = found.join(roots, ["image_id", "node"], "left").select("image_id", "node", F.coalesce("root", "node").alias("first"))
    number = F.row_number().over(Window.partitionBy("image_id").orderBy("first"))
    heads = pieces.filter("node = first").select("image_id", "first", number.alias("number"))
    return found, pieces.join(heads, ["image_id", "first"])


def pieces(tiles: DataFrame, sizes: DataFrame, limits: DataFrame) -> DataFrame:
    """image_id, number, ymin, ymax, xmin, xmax (half-open) and n_px of every piece of pixels above its image's threshold.

    ``tiles`` holds one plane per image, ``sizes`` its size_x, ``limits`` its threshold.  Pixels that touch by
    side or corner are one piece.  Pieces are numbered from 1 by their first pixel in reading order.
    """
    found, numbers = _numbered(tiles, sizes, limits)
    return found.join(numbers, ["image_id", "node"]).groupBy("image_id", "number").agg(
        *(f(c).alias(c) for f, c in ((F.min, "ymin"), (F.max, "ymax"), (F.min, "xmin"), (F.max, "xmax"), (F.sum, "n_px"))))


_RUNS = "image_id string, ty int, tx int, node array<long>, n array<long>, sum_y array<long>, sum_x array<long>, part array<int>, begin array<int>, end array<int>"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every chunk: its parts with their pixel counts and summed coordinates, and the runs of pixels that each has."""
    for batch in batches:
        for r in _records(batch):
            row, begin, end, part = touching_runs(np.asarray(r["px"]).reshape(r["h"], r["w"]) > r["threshold"])
            if not len(row):
                continue
            heads, own = np.unique(part, return_inverse=True)
            sums = np.zeros((3, len(heads)), np.int64)
            n = end - begin
            for total, values in zip(sums, (n, n * (r["y0"] + row), n * r["x0"] + (begin + end - 1) * n // 2)):
                np.add.at(total, own, values)
            node = (r["y0"] + row[heads]) * r["size_x"] + r["x0"] + begin[heads]
            flat = row * r["w"]
            arrays = [node, *sums, *(v.astype(np.int32) for v in (own, flat + begin, flat + end))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["image_id"]]), *(pa.array([r[k]], pa.int32()) for k in ("ty", "tx")), *(pa.array([v]) for v in arrays)],
                ["image_id", "ty", "tx", "node", "n", "sum_y", "sum_x", "part", "begin", "end"])


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed values of a stain's chunk in every part."""
    for batch in batches:
        for r in _records(batch):
            before = np.concatenate([[0], np.cumsum(np.asarray(r["px"], np.int64))])
            total = np.zeros(len(r["node"]), np.int64)
            np.add.at(total, r["part"], before[r["end"]] - before[r["begin"]])
            same = {k: [r[k]] * len(total) for k in ("image_id", "source_id", "c")}
            yield pa.RecordBatch.from_arrays([pa.array(same["image_id"]), pa.array(r["node"], pa.int64()), pa.array(same["source_id"]),
                                              pa.array(same["c"], pa.int32()), pa.array(total)], ["image_id", "node", "source_id", "c", "total"])


def measured_pieces(tiles: DataFrame, sizes: DataFrame, limits: DataFrame, stains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every piece (image_id, number, y, x: its mean pixel, n_px), and every stain's summed values in it.

    The first three tables are as for ``pieces``.  ``stains`` holds chunks on the same grid: image_id, ty, tx,
    source_id, c and px.  Sums have image_id, number, source_id, c and total; a stain without a chunk at a piece has none.
    """
    numbers = checkpointed(_numbered(tiles, sizes, limits)[1])
    runs = checkpointed(_located(tiles, sizes, limits).mapInArrow(_runs, _RUNS))
    parts = runs.select("image_id", F.inline(F.arrays_zip("node", "n", "sum_y", "sum_x"))).join(numbers, ["image_id", "node"])
    n = F.sum("n")
    found = parts.groupBy("image_id", "number").agg((F.sum("sum_y") / n).alias("y"), (F.sum("sum_x") / n).alias("x"), n.alias("n_px"))
    at = stains.filter("px is not null").join(runs.select("image_id", "ty", "tx", "node", "part", "begin", "end"), ["image_id", "ty", "tx"])
    sums = at.select("image_id", "source_id", "c", "px", "node", "part", "begin", "end").mapInArrow(
        _sums, "image_id string, node long, source_id string, c int, total long")
    return found, sums.join(numbers, ["image_id", "node"]).groupBy("image_id", "number", "source_id", "c").agg(F.sum("total").alias("total"))

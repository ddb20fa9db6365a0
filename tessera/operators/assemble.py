"""Placing rectangular pieces of pixels onto an output chunk grid.

Crops, pyramid levels, windows and channel sums all have the same shape:
many small rectangles ("pieces", in output coordinates) are summed into the
chunks of an output plane.  Each piece is cut in the JVM into the output
chunks it touches, and the cut pieces are shuffled and sorted by output chunk
key.  A task goes through them in that order and adds those of one chunk after
the other into a zero buffer, so no plane, slide or region is ever held by
one task, and small chunks cost little beyond their pixels.

Pieces carry a source id; pieces with the same id in one output chunk are
copies of one source chunk and are added once.  This folds the removal of
repeated input rows into the shuffle that placement needs anyway.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.chunks import ceil_div, grid_cells, slice_rect
from tessera.schema import PLANE, TILE_SCHEMA

PIECE_COLUMNS = PLANE + ["oy", "ox", "oh", "ow", "vals", "sid"]


def _cut(pieces: DataFrame, grid: DataFrame) -> DataFrame:
    p = pieces.join(grid.select(*PLANE, "size_y", "size_x", "chunk_h", "chunk_w", "div"), PLANE)
    n_ty = ceil_div(F.col("size_y"), F.col("chunk_h"))
    n_tx = ceil_div(F.col("size_x"), F.col("chunk_w"))
    ty_lo = F.greatest(F.lit(0), F.floor(F.col("oy") / F.col("chunk_h")).cast("int"))
    ty_hi = F.least(n_ty - 1, F.floor((F.col("oy") + F.col("oh") - 1) / F.col("chunk_h")).cast("int"))
    tx_lo = F.greatest(F.lit(0), F.floor(F.col("ox") / F.col("chunk_w")).cast("int"))
    tx_hi = F.least(n_tx - 1, F.floor((F.col("ox") + F.col("ow") - 1) / F.col("chunk_w")).cast("int"))
    p = (
        p.filter((F.col("oh") > 0) & (F.col("ow") > 0))
        .withColumn("_tys", ty_lo)
        .withColumn("_tye", ty_hi)
        .withColumn("_txs", tx_lo)
        .withColumn("_txe", tx_hi)
        .filter((F.col("_tys") <= F.col("_tye")) & (F.col("_txs") <= F.col("_txe")))
        .withColumn("ty", F.explode(F.sequence(F.col("_tys"), F.col("_tye"))))
        .withColumn("tx", F.explode(F.sequence(F.col("_txs"), F.col("_txe"))))
    )
    y0 = F.col("ty") * F.col("chunk_h")
    x0 = F.col("tx") * F.col("chunk_w")
    h = F.least(F.col("chunk_h"), F.col("size_y") - y0)
    w = F.least(F.col("chunk_w"), F.col("size_x") - x0)
    p = p.select(
        *PLANE, "ty", "tx", y0.alias("y0"), x0.alias("x0"), h.alias("h"), w.alias("w"),
        "oy", "ox", "oh", "ow", "vals", "sid", "div",
    )
    iy0 = F.greatest(F.col("oy"), F.col("y0"))
    iy1 = F.least(F.col("oy") + F.col("oh"), F.col("y0") + F.col("h"))
    ix0 = F.greatest(F.col("ox"), F.col("x0"))
    ix1 = F.least(F.col("ox") + F.col("ow"), F.col("x0") + F.col("w"))
    p = p.select(
        *PLANE, "ty", "tx", "y0", "x0", "h", "w",
        (iy0 - F.col("y0")).alias("ry"),
        (ix0 - F.col("x0")).alias("rx"),
        (iy1 - iy0).alias("rh"),
        (ix1 - ix0).alias("rw"),
        "oy", "ox", "oh", "ow", "vals", "sid", "div",
    ).filter((F.col("rh") > 0) & (F.col("rw") > 0))
    whole = (F.col("rh") == F.col("oh")) & (F.col("rw") == F.col("ow"))
    cut = F.when(whole, F.col("vals")).otherwise(
        slice_rect(
            F.col("vals"),
            F.col("ow"),
            F.col("ry") + F.col("y0") - F.col("oy"),
            F.col("rx") + F.col("x0") - F.col("ox"),
            F.col("rh"),
            F.col("rw"),
        )
    )
    return p.select(*PLANE, "ty", "tx", "y0", "x0", "h", "w", "ry", "rx", "rh", "rw", cut.alias("vals"), "sid", "div")


#: Pixels of finished chunks that a task hands on together.
_TOGETHER = 1 << 20


def _assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The output chunks of cut pieces that are in the order of their chunk; one chunk is filled at a time."""
    names = [*PLANE, "ty", "tx", "y0", "x0", "h", "w"]
    last = buf = None
    seen: set[int] = set()
    done: list[tuple] = []
    size = 0

    def finish() -> None:
        done.append((*last[:-1], (buf // last[-1] if last[-1] != 1 else buf).astype(np.int32).ravel()))

    def packed() -> pa.RecordBatch:
        *keys, px = zip(*done)
        offsets = pa.array(np.cumsum([0, *map(len, px)]), pa.int32())
        return pa.RecordBatch.from_arrays([*(pa.array(v, t.type) for v, t in zip(keys, _ARROW_TILE_SCHEMA)), pa.ListArray.from_arrays(offsets, np.concatenate(px))],
                                          schema=_ARROW_TILE_SCHEMA)

    for batch in batches:
        vals = batch.column("vals")
        flat, ends = vals.values.to_numpy(zero_copy_only=False), vals.offsets.to_numpy()
        rows = zip(*(batch.column(n).to_pylist() for n in [*names, "div"]))
        parts = zip(*(batch.column(n).to_pylist() for n in ("ry", "rx", "rh", "rw", "sid")), vals.is_valid().to_pylist())
        for i, (row, (ry, rx, rh, rw, sid, valid)) in enumerate(zip(rows, parts)):
            if last is None or row[:_KEYS] != last[:_KEYS]:
                if last is not None:
                    finish()
                    size += buf.size
                    if size >= _TOGETHER:
                        yield packed()
                        done, size = [], 0
                last, buf, seen = row, np.zeros((row[-3], row[-2]), np.int64), set()
            if valid and sid not in seen:
                seen.add(sid)
                buf[ry:ry + rh, rx:rx + rw] += flat[ends[i]:ends[i + 1]].reshape(rh, rw)
    if last is not None:
        finish()
        yield packed()


#: Columns that tell output chunks apart.
_KEYS = len(PLANE) + 2

_ARROW_TILE_SCHEMA = pa.schema(
    [pa.field(n, pa.string() if n == "image_id" else pa.int32()) for n in PLANE + ["ty", "tx", "y0", "x0", "h", "w"]]
    + [pa.field("px", pa.list_(pa.int32()))]
)


def place(pieces: DataFrame, grid: DataFrame, divisor: int = 1, include_empty: bool = True) -> DataFrame:
    """Sum ``pieces`` into the chunks of ``grid`` and return tile rows.

    ``pieces``: PLANE, oy, ox, oh, ow (output coordinates), vals (row-major
    bigint array of oh*ow values), sid (source id).  ``grid``: one row per
    output plane with size_y, size_x, chunk_h, chunk_w and optionally div.
    Each output value is ``floor(sum / div)``, div defaulting to ``divisor``.  With ``include_empty`` every chunk of the
    grid is returned, all-zero ones included; otherwise only chunks that
    received a piece.
    """
    if "div" not in grid.columns:
        grid = grid.withColumn("div", F.lit(divisor).cast("long"))
    cut = _cut(pieces.select(*PIECE_COLUMNS), grid)
    if include_empty:
        cells = grid_cells(grid).join(grid.select(*PLANE, "div"), PLANE)
        empty = cells.select(
            *PLANE, "ty", "tx", "y0", "x0", "h", "w",
            F.lit(0).alias("ry"), F.lit(0).alias("rx"), F.lit(0).alias("rh"), F.lit(0).alias("rw"),
            F.lit(None).cast("array<bigint>").alias("vals"), F.lit(None).cast("long").alias("sid"), "div",
        )
        cut = cut.unionByName(empty)
    key = [*PLANE, "ty", "tx"]
    return cut.repartition(*key).sortWithinPartitions(*key).mapInArrow(_assemble, TILE_SCHEMA)


def tile_pieces(tiles: DataFrame, dy: str | int = 0, dx: str | int = 0) -> DataFrame:
    """Whole chunks as pieces, optionally shifted by columns or constants ``dy``, ``dx``."""
    shift_y = F.col(dy) if isinstance(dy, str) else F.lit(dy)
    shift_x = F.col(dx) if isinstance(dx, str) else F.lit(dx)
    from tessera.operators.chunks import source_id

    return tiles.filter(F.col("px").isNotNull()).select(
        *PLANE,
        (F.col("y0") + shift_y).alias("oy"),
        (F.col("x0") + shift_x).alias("ox"),
        F.col("h").alias("oh"),
        F.col("w").alias("ow"),
        F.col("px").cast("array<bigint>").alias("vals"),
        source_id(F.col("c"), F.col("ty"), F.col("tx")).alias("sid"),
    )

"""Annotation regions: reading, clamping, cropping, shapes and upserts.

A region is an integer box in level-0 pixels, half-open: rows ymin..ymax-1
and columns xmin..xmax-1.  Regions are stored one JSON file per region at
``<root>/<image_id>/<region_id>.json``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.assemble import place
from tessera.operators.chunks import ceil_div, slice_rect, source_id
from tessera.schema import PLANE

REGION_COLUMNS = ["image_id", "region_id", "region_index", "ymin", "ymax", "xmin", "xmax"]
_MEMBERS = ("index", "ymin", "ymax", "xmin", "xmax")


def _int_member(content: Column, name: str) -> Column:
    """The integer literal of JSON member ``name``; null if absent or not a plain integer."""
    raw = F.regexp_extract(content, r'"' + name + r'"\s*:\s*(-?\d+)\s*[,}]', 1)
    ok = (raw != "") & (F.length(raw) <= 11)
    val = F.when(ok, raw.cast("long"))
    return F.when((val >= -(2**31)) & (val < 2**31), val.cast("int"))


def parse_regions(files: DataFrame) -> DataFrame:
    """All region files with parsed members and an ``error`` (null when the file is valid)."""
    content = F.col("content")
    parts = F.split(F.col("file_path"), "/")
    is_object = F.get_json_object(content, "$").isNotNull() & F.trim(content).startswith("{")
    df = files.select(
        "file_path",
        F.element_at(parts, -2).alias("image_id"),
        F.regexp_replace(F.element_at(parts, -1), r"\.json$", "").alias("region_id"),
        is_object.alias("_ok"),
        *[_int_member(content, m).alias(f"_{m}") for m in _MEMBERS],
    )
    missing = F.concat_ws(",", *[F.when(F.col(f"_{m}").isNull(), F.lit(m)) for m in _MEMBERS])
    error = F.when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("unparseable")).when(
        missing != "", F.concat(F.lit("bad members: "), missing)
    )
    return df.select(
        "file_path",
        "image_id",
        "region_id",
        F.col("_index").alias("region_index"),
        F.col("_ymin").alias("ymin"),
        F.col("_ymax").alias("ymax"),
        F.col("_xmin").alias("xmin"),
        F.col("_xmax").alias("xmax"),
        error.alias("error"),
    )


def read_regions(files: DataFrame) -> DataFrame:
    """Valid region files as a regions table; values as written, no clamping."""
    return parse_regions(files).filter(F.col("error").isNull()).select(*REGION_COLUMNS)


def quarantined_regions(files: DataFrame) -> DataFrame:
    """Region files that do not parse or have missing or non-integer members, with the reason."""
    return parse_regions(files).filter(F.col("error").isNotNull()).select("file_path", "error")


def region_json(regions: DataFrame, root: str) -> DataFrame:
    """The file path and exact JSON text of each region."""
    content = F.format_string(
        '{"index": %d, "ymin": %d, "ymax": %d, "xmin": %d, "xmax": %d}',
        "region_index", "ymin", "ymax", "xmin", "xmax",
    )
    path = F.concat(F.lit(root.rstrip("/") + "/"), F.col("image_id"), F.lit("/"), F.col("region_id"), F.lit(".json"))
    return regions.select(path.alias("file_path"), content.alias("content"))


def clamp_regions(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Clamp boxes to their slide (``sizes``: image_id, size_y, size_x) and drop empty ones."""
    r = regions.join(sizes.select("image_id", "size_y", "size_x"), "image_id")
    out = r.select(
        "image_id",
        "region_id",
        "region_index",
        F.greatest(F.col("ymin"), F.lit(0)).alias("ymin"),
        F.least(F.col("ymax"), F.col("size_y")).alias("ymax"),
        F.greatest(F.col("xmin"), F.lit(0)).alias("xmin"),
        F.least(F.col("xmax"), F.col("size_x")).alias("xmax"),
    )
    return out.filter((F.col("ymin") < F.col("ymax")) & (F.col("xmin") < F.col("xmax")))


def crop_id(image_id: Column, region_id: Column) -> Column:
    return F.concat(image_id, F.lit("_"), region_id)


def crop_regions(tiles: DataFrame, boxes: DataFrame, slide_grid: DataFrame, planes: DataFrame,
                 whole: bool = False) -> DataFrame:
    """Cut every box out of level 0 of its slide, at all t, c and z, as new tiled images.

    ``boxes``: clamped regions.  ``slide_grid``: image_id, chunk_h, chunk_w
    (the slide's chunk grid, also used for the crops).  ``planes``: the
    level-0 planes (image_id, t, c, z) present per slide.  Boxes are
    exploded into the source chunk positions they cover and equi-joined with
    the chunks, so each chunk meets only the boxes that overlap it.  With
    ``whole`` each crop plane is one chunk (for small windows); parts of a
    box outside the slide are zeros.
    """
    return place(crop_pieces(tiles, boxes, slide_grid), crop_grid(boxes, slide_grid, planes, whole))


def crop_pieces(tiles: DataFrame, boxes: DataFrame, slide_grid: DataFrame) -> DataFrame:
    """The parts of level-0 chunks inside each box, in the box's coordinates, before placement.

    Columns: PLANE (image_id = '<slide>_<region_id>'), oy, ox, oh, ow,
    vals (row-major) and sid (the source chunk, so copies can be told
    apart).  Pieces of one crop never overlap except as copies.
    """
    b = boxes.join(slide_grid.select("image_id", "chunk_h", "chunk_w"), "image_id")
    cover = (
        b.withColumn("ty", F.explode(F.sequence(F.floor(F.col("ymin") / F.col("chunk_h")).cast("int"),
                                                F.floor((F.col("ymax") - 1) / F.col("chunk_h")).cast("int"))))
        .withColumn("tx", F.explode(F.sequence(F.floor(F.col("xmin") / F.col("chunk_w")).cast("int"),
                                               F.floor((F.col("xmax") - 1) / F.col("chunk_w")).cast("int"))))
        .select("image_id", "region_id", "ty", "tx", "ymin", "ymax", "xmin", "xmax")
    )
    src = tiles.filter((F.col("level") == 0) & F.col("px").isNotNull())
    j = src.join(cover, ["image_id", "ty", "tx"])
    iy0 = F.greatest(F.col("y0"), F.col("ymin"))
    iy1 = F.least(F.col("y0") + F.col("h"), F.col("ymax"))
    ix0 = F.greatest(F.col("x0"), F.col("xmin"))
    ix1 = F.least(F.col("x0") + F.col("w"), F.col("xmax"))
    j = j.select(
        "*", iy0.alias("_iy0"), iy1.alias("_iy1"), ix0.alias("_ix0"), ix1.alias("_ix1")
    ).filter((F.col("_iy0") < F.col("_iy1")) & (F.col("_ix0") < F.col("_ix1")))
    nr = F.col("_iy1") - F.col("_iy0")
    nc = F.col("_ix1") - F.col("_ix0")
    vals = slice_rect(F.col("px"), F.col("w"), F.col("_iy0") - F.col("y0"), F.col("_ix0") - F.col("x0"), nr, nc)
    pieces = j.select(
        crop_id(F.col("image_id"), F.col("region_id")).alias("image_id"),
        F.lit(0).alias("level"),
        "t",
        "c",
        "z",
        (F.col("_iy0") - F.col("ymin")).alias("oy"),
        (F.col("_ix0") - F.col("xmin")).alias("ox"),
        nr.alias("oh"),
        nc.alias("ow"),
        vals.cast("array<bigint>").alias("vals"),
        source_id(F.col("c"), F.col("ty"), F.col("tx")).alias("sid"),
    )
    return pieces


def crop_grid(boxes: DataFrame, slide_grid: DataFrame, planes: DataFrame, whole: bool = False) -> DataFrame:
    """The level-0 planes of every crop: PLANE, size_y, size_x, chunk_h, chunk_w."""
    b = boxes.join(slide_grid.select("image_id", "chunk_h", "chunk_w"), "image_id")
    return b.join(planes.select("image_id", "t", "c", "z"), "image_id").select(
        crop_id(F.col("image_id"), F.col("region_id")).alias("image_id"),
        F.lit(0).alias("level"),
        "t",
        "c",
        "z",
        (F.col("ymax") - F.col("ymin")).alias("size_y"),
        (F.col("xmax") - F.col("xmin")).alias("size_x"),
        (F.col("ymax") - F.col("ymin")).alias("chunk_h") if whole else F.col("chunk_h"),
        (F.col("xmax") - F.col("xmin")).alias("chunk_w") if whole else F.col("chunk_w"),
    )


def region_sums(tiles: DataFrame, boxes: DataFrame, slide_grid: DataFrame, positive: int) -> DataFrame:
    """image_id, region_id, c, total, highest and n_positive (pixels from ``positive`` on) of the chunks' parts inside each box.

    ``tiles`` holds distinct chunks of one plane per channel.  Every chunk meets the list of boxes over it once,
    so pixels are neither copied for overlapping boxes nor shuffled again.
    """
    b = boxes.join(slide_grid.select("image_id", "chunk_h", "chunk_w"), "image_id")
    for name, low, high, size in (("ty", "ymin", "ymax", "chunk_h"), ("tx", "xmin", "xmax", "chunk_w")):
        b = b.withColumn(name, F.explode(F.sequence(*(F.floor(at / F.col(size)).cast("int") for at in (F.col(low), F.col(high) - 1)))))
    over = b.groupBy("image_id", "ty", "tx").agg(F.collect_list(F.struct("region_id", "ymin", "ymax", "xmin", "xmax")).alias("boxes"))

    def fn(batches):
        for batch in batches:
            out = []
            px = batch.column("px")
            ends, flat = px.offsets.to_numpy(), px.values.to_numpy(zero_copy_only=False)
            for i, r in enumerate(batch.drop_columns(["px"]).to_pylist()):
                a = flat[ends[i]:ends[i + 1]].reshape(r["h"], r["w"])
                for box in r["boxes"]:
                    y, x = max(box["ymin"] - r["y0"], 0), max(box["xmin"] - r["x0"], 0)
                    part = a[y:max(box["ymax"] - r["y0"], 0), x:max(box["xmax"] - r["x0"], 0)]
                    if part.size:
                        out.append((r["image_id"], box["region_id"], r["c"], int(part.sum(dtype=np.int64)), int(part.max()), int((part >= positive).sum())))
            names = ["image_id", "region_id", "c", "total", "highest", "n_positive"]
            types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(list(zip(*out)) or [[]] * 6, types)], names)

    parts = tiles.select("image_id", "c", "ty", "tx", "y0", "x0", "h", "w", "px").join(over, ["image_id", "ty", "tx"]).mapInArrow(
        fn, "image_id string, region_id string, c int, total long, highest int, n_positive long")
    return parts.groupBy("image_id", "region_id", "c").agg(F.sum("total").alias("total"), F.max("highest").alias("highest"), F.sum("n_positive").alias("n_positive"))


def region_id_from_index(index: Column) -> Column:
    """'region_' and the index zero-padded to at least three digits."""
    return F.concat(F.lit("region_"), F.format_string("%03d", index))


def shapes_to_regions(shapes: DataFrame) -> DataFrame:
    """Integer level-0 bounding boxes of shapes drawn on a preview level, numbered per slide.

    Vertices are scaled by 2^display_level and truncated toward zero;
    vertices with a null coordinate are ignored.  Shapes are numbered 1, 2,
    ... by drawing order over all shapes of a slide, and a shape without a
    complete vertex keeps its number but gives no box.
    """
    shapes = shapes.dropDuplicates(["image_id", "shape_pos"])
    scale = F.pow(F.lit(2.0), F.col("display_level"))
    pts = F.filter(F.col("vertices"), lambda v: v["y"].isNotNull() & v["x"].isNotNull())
    ys = F.transform(pts, lambda v: (v["y"] * scale).cast("long"))
    xs = F.transform(pts, lambda v: (v["x"] * scale).cast("long"))
    number = F.row_number().over(Window.partitionBy("image_id").orderBy("shape_pos"))
    df = shapes.select(
        "image_id",
        number.cast("int").alias("region_index"),
        F.array_min(ys).cast("int").alias("ymin"),
        F.array_max(ys).cast("int").alias("ymax"),
        F.array_min(xs).cast("int").alias("xmin"),
        F.array_max(xs).cast("int").alias("xmax"),
        F.size(pts).alias("_n"),
    )
    return df.filter(F.col("_n") > 0).select(
        "image_id", region_id_from_index(F.col("region_index")).alias("region_id"),
        "region_index", "ymin", "ymax", "xmin", "xmax",
    )


def regions_to_shapes(regions: DataFrame, display_level: int = 6) -> DataFrame:
    """Rectangle shapes on a preview level: corners (ymin,xmin), (ymin,xmax), (ymax,xmax), (ymax,xmin)."""
    d = F.lit(float(2 ** display_level))

    def v(y, x):
        return F.struct((F.col(y) / d).cast("double").alias("y"), (F.col(x) / d).cast("double").alias("x"))

    return regions.select(
        "image_id",
        "region_id",
        F.lit(display_level).alias("display_level"),
        F.array(v("ymin", "xmin"), v("ymin", "xmax"), v("ymax", "xmax"), v("ymax", "xmin")).alias("vertices"),
    )


def sync_regions(current: DataFrame, stored: DataFrame, overwrite: bool = False) -> DataFrame:
    """Upsert current regions into stored ones, per slide that has current regions.

    Ids in both are 'update' with current bounds when ``overwrite``, else
    'keep' with stored bounds; ids only current are 'insert'; ids only
    stored are 'delete' with null bounds, in both modes.
    """
    cur = current.select(*[F.col(c).alias(f"c_{c}") if c not in ("image_id", "region_id") else F.col(c) for c in REGION_COLUMNS])
    sto = stored.select(*[F.col(c).alias(f"s_{c}") if c not in ("image_id", "region_id") else F.col(c) for c in REGION_COLUMNS])
    slides = current.select("image_id").distinct()
    sto = sto.join(slides, "image_id", "left_semi")
    j = cur.join(sto, ["image_id", "region_id"], "full_outer")
    in_cur = F.col("c_region_index").isNotNull()
    in_sto = F.col("s_region_index").isNotNull()
    action = (
        F.when(in_cur & in_sto, F.lit("update" if overwrite else "keep"))
        .when(in_cur, F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    take_cur = in_cur & (F.lit(overwrite) | ~in_sto)
    cols = []
    for c in ("region_index", "ymin", "ymax", "xmin", "xmax"):
        cols.append(F.when(take_cur, F.col(f"c_{c}")).when(in_cur, F.col(f"s_{c}")).alias(c))
    return j.select("image_id", "region_id", *cols, action.alias("action"))


def save_annotations(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Regions after upserting current into stored with overwrite; slides without shapes keep theirs."""
    synced = sync_regions(current, stored, overwrite=True)
    untouched = stored.join(current.select("image_id").distinct(), "image_id", "left_anti").select(
        *REGION_COLUMNS, F.lit("keep").alias("action")
    )
    return synced.unionByName(untouched)


def output_paths(boxes: DataFrame, names: DataFrame, flatten: bool = True) -> DataFrame:
    """Output file of every crop: '<name>_<region_id>.ome.tiff', or '<name>/<region_id>.ome.tiff'.

    ``names``: image_id, name (one output name per slide).
    """
    j = boxes.select("image_id", "region_id").join(names.select("image_id", "name"), "image_id", "left")
    name = F.coalesce(F.col("name"), F.col("image_id"))
    sep = "_" if flatten else "/"
    return j.select("image_id", "region_id", F.concat(name, F.lit(sep), F.col("region_id"), F.lit(".ome.tiff")).alias("out_path"))

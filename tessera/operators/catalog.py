"""Slide catalogue: file discovery, the hand-edited slide sheet, renames and groups.

The slide sheet ("manifest") has one row per raw slide file: ``filename``
(file stem), ``path``, ``include`` and ``rename``.  Everything here is
plain DataFrame work over listings and small control tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.schema import MANIFEST_COLUMNS

# Characters that may not appear in an output folder or file name.
ILLEGAL_NAME_CHARS = '<>:"/\\|?*'
_ILLEGAL_RE = "[" + re.escape(ILLEGAL_NAME_CHARS) + "]"


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def parent_folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/[^/]*$", "")


def is_blank(s: Column) -> Column:
    """True when null, empty or only white space (tabs included)."""
    return s.isNull() | ~s.rlike(r"\S")


def glob_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def discover_slides(files: DataFrame, pattern: str = "*.vsi") -> DataFrame:
    """Raw slide files as sheet rows: stem, path, include=true, no rename.

    A slide is a distinct path whose last segment matches ``pattern`` (case
    matters) and does not start with '.'; files inside a ``_<stem>_``
    companion folder are not slides.
    """
    name = last_segment(F.col("path"))
    companion = F.col("path").rlike(r"/_[^/]*_/")
    suffix = pattern[1:] if pattern.startswith("*") and "*" not in pattern[1:] else None
    stem = F.regexp_replace(name, re.escape(suffix) + "$" if suffix else r"\.[^.]*$", "")
    paths = files.select("path").distinct()
    return paths.filter(name.rlike(glob_regex(pattern)) & ~name.startswith(".") & ~companion).select(
        stem.alias("filename"),
        "path",
        F.lit(True).alias("include"),
        F.lit(None).cast("string").alias("rename"),
    )


def discover_images(files: DataFrame, max_images: int | None = None) -> DataFrame:
    """Converted images to process: OME-TIFF files if any exist, else OME-Zarr stores.

    Sorted by file name, then path; the first ``max_images`` are kept (None
    or 0 keeps all).  Whether any OME-TIFF exists is one small check; the
    listing has one row per file, so the global ranking is cheap.
    """
    name = last_segment(F.col("path"))
    paths = files.select("path").distinct().select("path", name.alias("name"))
    tif = paths.filter(F.col("name").rlike(r"\.ome\.tiff?$") & ~F.col("name").startswith("."))
    zarr = paths.filter(F.col("name").endswith(".ome.zarr") & ~F.col("name").startswith("."))
    if tif.limit(1).count() > 0:
        cand = tif.withColumn("format", F.lit("ome-tiff"))
    else:
        cand = zarr.withColumn("format", F.lit("ome-zarr"))
    rank = F.row_number().over(Window.orderBy("name", "path"))
    out = cand.select(
        F.regexp_replace("name", r"\.ome\.(tiff?|zarr)$", "").alias("image_id"),
        "path",
        "format",
        rank.cast("int").alias("rank"),
    )
    if max_images:
        out = out.filter(F.col("rank") <= max_images)
    return out


def filter_included(manifest: DataFrame) -> DataFrame:
    """Rows marked for processing; a null include counts as not included."""
    return manifest.filter(F.col("include") == F.lit(True))


def manifest_counts(manifest: DataFrame) -> DataFrame:
    inc = F.col("include") == F.lit(True)
    return manifest.agg(
        F.count_if(inc).alias("included"),
        F.count_if(~F.coalesce(inc, F.lit(False))).alias("excluded"),
        F.count(F.lit(1)).alias("total"),
    )


def validate_manifest(manifest: DataFrame, rename: bool = True) -> DataFrame:
    """Every rule each sheet row breaks: one row per sheet row and rule.

    Rules: path_missing; for included rows with ``rename``: rename_missing,
    rename_illegal and rename_repeated (another included row has the same
    rename exactly).
    """
    rows = manifest.select(*MANIFEST_COLUMNS)
    inc = F.col("include") == F.lit(True)
    checks = [F.when(is_blank(F.col("path")), F.lit("path_missing"))]
    if rename:
        repeated = (
            rows.filter(inc & F.col("rename").isNotNull())
            .groupBy("rename")
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select("rename", F.lit(True).alias("_rep"))
        )
        rows = rows.join(repeated, "rename", "left")
        checks += [
            F.when(inc & is_blank(F.col("rename")), F.lit("rename_missing")),
            F.when(inc & F.col("rename").rlike(_ILLEGAL_RE), F.lit("rename_illegal")),
            F.when(inc & F.coalesce(F.col("_rep"), F.lit(False)), F.lit("rename_repeated")),
        ]
    return rows.select(*MANIFEST_COLUMNS, F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule")).select(
        "filename", "path", "rename", "rule"
    )


def output_name(rename: Column, filename: Column) -> Column:
    """The rename when it holds a non-white-space character, else the file stem."""
    return F.when(is_blank(rename), filename).otherwise(rename)


def apply_renames(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Output name per slide and matching sheet row: rename if present, else image_id."""
    m = manifest.select(F.col("filename").alias("image_id"), F.col("path").alias("sheet_path"), "rename")
    j = images.select("image_id").join(m, "image_id", "left")
    return j.select("image_id", "sheet_path", output_name(F.col("rename"), F.col("image_id")).alias("name"))


def output_names(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """One output name per slide: the first by sheet path when two sheet rows match."""
    r = apply_renames(images, manifest)
    return r.groupBy("image_id").agg(
        F.coalesce(F.min_by("name", "sheet_path"), F.first("name")).alias("name")
    )


def missing_assignments(items: DataFrame, manifest: DataFrame) -> DataFrame:
    """Slides with no sheet row ('no_row') or only blank renames ('blank'); sheet rows naming no slide ('no_item')."""
    it = items.select(F.col("image_id").alias("name")).distinct()
    per = manifest.groupBy(F.col("filename").alias("name")).agg(
        F.max((~is_blank(F.col("rename"))).cast("int")).alias("_usable")
    )
    no_row = it.join(per, "name", "left_anti").select("name", F.lit("no_row").alias("problem"))
    blank = it.join(per.filter(F.col("_usable") == 0), "name", "left_semi").select("name", F.lit("blank").alias("problem"))
    no_item = per.join(it, "name", "left_anti").select("name", F.lit("no_item").alias("problem"))
    return no_row.unionByName(blank).unionByName(no_item)


def pending_slides(manifest: DataFrame, existing: DataFrame, overwrite: bool = False) -> DataFrame:
    """Included sheet rows whose output image does not exist yet (all included rows with ``overwrite``)."""
    rows = filter_included(manifest).select(
        "filename", "path", output_name(F.col("rename"), F.col("filename")).alias("image_name")
    )
    if overwrite:
        return rows
    have = existing.select(F.col("image_id").alias("image_name")).distinct()
    return rows.join(have, "image_name", "left_anti").select("filename", "path", "image_name")


def merge_manifest(found: DataFrame, existing: DataFrame, append: bool = True, prefer: str = "existing") -> DataFrame:
    """Merge freshly found slides into the edited sheet: one row per filename.

    ``prefer='existing'`` keeps the user's row (smallest path) for listed
    slides; ``prefer='found'`` lets found rows win.  Within each source the
    smallest path wins.  With ``append=False`` the existing sheet is returned.
    """
    if not append:
        return existing.select(*MANIFEST_COLUMNS)
    if prefer not in ("existing", "found"):
        raise ValueError(f"prefer must be 'existing' or 'found', not {prefer!r}")
    f_rank, e_rank = (0, 1) if prefer == "found" else (1, 0)
    both = found.select(*MANIFEST_COLUMNS, F.lit(f_rank).alias("_src")).unionByName(
        existing.select(*MANIFEST_COLUMNS, F.lit(e_rank).alias("_src"))
    )
    order = F.struct(F.col("_src"), F.col("path"))
    best = both.groupBy("filename").agg(F.min_by(F.struct(*MANIFEST_COLUMNS), order).alias("row"))
    return best.select("row.*")


def organize_groups(files: DataFrame, sheet: DataFrame, root: str = "/lab/converted") -> DataFrame:
    """Target path of every crop file in its alignment subfolder, or the problems that block the move.

    Files are the distinct '.ome.tiff' paths directly in ``root``.  If any
    file is unassigned, has a blank subfolder, two different subfolders, or
    any '.ome.tiff' already sits below a subfolder of root, only the
    problems are returned (target null, a row for each) and nothing may be moved.
    """
    root = root.rstrip("/")
    paths = files.select("path").distinct().filter(F.col("path").endswith(".ome.tiff"))
    direct = paths.filter(parent_folder(F.col("path")) == root).select("path", last_segment(F.col("path")).alias("name"))
    nested = paths.filter(F.col("path").startswith(root + "/") & (parent_folder(F.col("path")) != root))
    per_name = sheet.groupBy(F.col("file_name").alias("name")).agg(
        F.max(is_blank(F.col("subfolder")).cast("int")).alias("_blank"),
        F.count_distinct(F.when(~is_blank(F.col("subfolder")), F.col("subfolder"))).alias("_n"),
        F.max(F.when(~is_blank(F.col("subfolder")), F.col("subfolder"))).alias("subfolder"),
    )
    j = direct.join(per_name, "name", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_n").isNull(), F.lit("unassigned")),
        F.when(F.col("_n") > 1, F.lit("conflict")),
        F.when(F.col("_blank") == 1, F.lit("blank")),
    ))
    checked = j.select("path", "name", "subfolder", F.explode_outer(problems).alias("problem"))
    problems = checked.filter(F.col("problem").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("subfolder"), F.lit(None).cast("string").alias("target"), "problem"
    ).unionByName(
        nested.select("path", F.lit(None).cast("string").alias("subfolder"), F.lit(None).cast("string").alias("target"),
                      F.lit("nested").alias("problem"))
    )
    if problems.limit(1).count() > 0:
        return problems
    return checked.select(
        "path", "subfolder",
        F.concat(F.lit(root + "/"), F.col("subfolder"), F.lit("/"), F.col("name")).alias("target"),
        F.lit(None).cast("string").alias("problem"),
    )


def assign_groups(files: DataFrame, sheet: DataFrame, root: str = "/lab/converted") -> DataFrame:
    """Crop files directly in ``root`` with exactly one non-blank subfolder row, and their target."""
    root = root.rstrip("/")
    paths = files.select("path").distinct().filter(F.col("path").endswith(".ome.tiff"))
    direct = paths.filter(parent_folder(F.col("path")) == root).select("path", last_segment(F.col("path")).alias("name"))
    per_name = (
        sheet.filter(~is_blank(F.col("subfolder")))
        .groupBy(F.col("file_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("subfolder").alias("subfolder"))
        .filter(F.col("_n") == 1)
    )
    return direct.join(per_name, "name").select(
        "path", "subfolder", F.concat(F.lit(root + "/"), F.col("subfolder"), F.lit("/"), F.col("name")).alias("target")
    )


def flatten_groups(files: DataFrame, root: str = "/lab/converted") -> DataFrame:
    """Map nested image files back to ``root``: per name the file in root wins, else the smallest path."""
    root = root.rstrip("/")
    paths = files.select("path").distinct().filter(
        F.col("path").endswith(".ome.tiff") & F.col("path").startswith(root + "/")
    )
    c = paths.select("path", last_segment(F.col("path")).alias("name"), (parent_folder(F.col("path")) == root).alias("_direct"))
    win = c.groupBy("name").agg(F.min_by("path", F.struct((~F.col("_direct")).alias("d"), F.col("path").alias("p"))).alias("_win"))
    j = c.join(win, "name")
    is_win = F.col("path") == F.col("_win")
    return j.select(
        "path",
        "name",
        F.when(is_win, F.concat(F.lit(root + "/"), F.col("name"))).alias("target"),
        F.when(is_win & F.col("_direct"), F.lit("keep")).when(is_win, F.lit("move")).otherwise(F.lit("skip")).alias("action"),
    )


def audit_slides(slides: DataFrame, sheet: DataFrame, images: DataFrame, tiles: DataFrame, regions: DataFrame, usable: DataFrame) -> DataFrame:
    """How far every slide got, and how much of its level-0 pixel data is missing or broken; one row per name.

    ``slides`` are the listed scanner files, ``images`` the converted stores with their sizes and chunk
    sides, ``regions`` all annotated regions and ``usable`` those that lie on their slide.  The expected and
    absent chunks of a slide of unknown size are null.
    """
    rows, columns = F.ceil(F.col("size_y") / F.col("chunk_h")), F.ceil(F.col("size_x") / F.col("chunk_w"))
    sizes = images.select("image_id", "size_t", "size_c", "size_z", rows.alias("rows"), columns.alias("columns"))
    expected = F.col("size_t").cast("long") * F.col("size_c") * F.col("size_z") * F.col("rows") * F.col("columns")
    key = ["t", "c", "z", "ty", "tx"]
    whole = F.coalesce(F.size("px") == F.col("h") * F.col("w"), F.lit(False)) & F.col("px").isNotNull()
    chunks = tiles.filter("level = 0").select("image_id", *key, whole.alias("whole")).groupBy("image_id", *key).agg(F.bool_and("whole").alias("whole"))
    inside = F.lit(True)
    for n, side in zip(key, ("size_t", "size_c", "size_z", "rows", "columns")):
        inside = inside & (F.col(n) >= 0) & (F.col(n) < F.col(side))
    found = chunks.join(sizes, "image_id", "left").groupBy("image_id").agg(
        F.count("*").alias("found_chunks"), F.count_if(inside).alias("inside"), F.count_if(~F.col("whole")).alias("broken_chunks"))
    yes, one = F.lit(True), F.lit(1).cast("long")
    facts = [
        slides.select(F.col("filename").alias("name"), yes.alias("listed")),
        sheet.select(F.col("filename").alias("name"), F.col("include").alias("included")),
        sizes.select(F.col("image_id").alias("name"), yes.alias("converted"), expected.alias("expected_chunks")),
        found.withColumnRenamed("image_id", "name"),
        regions.select(F.col("image_id").alias("name"), one.alias("regions")),
        usable.select(F.col("image_id").alias("name"), one.alias("usable_regions")),
    ]
    table = facts[0]
    for f in facts[1:]:
        table = table.unionByName(f, allowMissingColumns=True)
    flags = [F.coalesce(F.bool_or(n), F.lit(False)).alias(n) for n in ("listed", "included", "converted")]
    found_chunks, inside_chunks, broken, all_regions, on_slide = (
        F.coalesce(F.sum(n), F.lit(0).cast("long")) for n in ("found_chunks", "inside", "broken_chunks", "regions", "usable_regions"))
    return table.filter("name is not null").groupBy("name").agg(
        *flags, F.max("expected_chunks").alias("expected_chunks"), found_chunks.alias("found_chunks"),
        (F.max("expected_chunks") - inside_chunks).alias("absent_chunks"), broken.alias("broken_chunks"),
        all_regions.alias("regions"), on_slide.alias("usable_regions"))

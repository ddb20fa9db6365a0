"""Catalogue jobs: listings, the slide sheet, OME-XML metadata, scanner reports and channel naming.

Every function takes a session and the folder holding the collection's
tables and returns a DataFrame.  These tables hold one row per file,
slide or sheet row, so the work is small joins and aggregates; none of it
reads pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import colors
from tessera.operators import catalog, metadata, reports
from tessera.plans.common import Collection
from tessera.sources import manifest_csv


def discover_slides(spark: SparkSession, root: str, pattern: str = "*.vsi") -> DataFrame:
    """Raw scanner slide files of the listings as sheet rows (stem, path, include, rename)."""
    return catalog.discover_slides(Collection(spark, root).table("slide_files"), pattern)


def discover_images(spark: SparkSession, root: str, max_images: int | None = None) -> DataFrame:
    """Converted images to process: OME-TIFF files if any are listed, else OME-Zarr stores."""
    return catalog.discover_images(Collection(spark, root).table("slide_files"), max_images)


def audit_slides(spark: SparkSession, root: str) -> DataFrame:
    """How far every slide got, from scanner folder to annotated image, and what its pixel data lacks."""
    col = Collection(spark, root)
    images = col.images.join(col.headers.select("image_id", "chunk_h", "chunk_w"), "image_id")
    return catalog.audit_slides(catalog.discover_slides(col.table("slide_files")), col.table("manifest_sheet"), images,
                                col.tiles, col.regions, col.boxes)


def filter_included(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows marked for processing."""
    return catalog.filter_included(Collection(spark, root).table("manifest_sheet"))


def manifest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Included, excluded and total sheet rows."""
    return catalog.manifest_counts(Collection(spark, root).table("manifest_sheet"))


def validate_manifest(spark: SparkSession, root: str, rename: bool = True) -> DataFrame:
    """Every rule the sheet breaks, one row per sheet row and rule."""
    return catalog.validate_manifest(Collection(spark, root).table("manifest_sheet"), rename)


def apply_renames(spark: SparkSession, root: str) -> DataFrame:
    """Output name of every slide: the sheet's rename if present, else its own id."""
    col = Collection(spark, root)
    return catalog.apply_renames(col.headers, col.table("manifest_sheet"))


def missing_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Slides without a usable sheet entry, and sheet entries naming no slide."""
    col = Collection(spark, root)
    return catalog.missing_assignments(col.headers, col.table("manifest_sheet"))


def pending_slides(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Included sheet slides whose output image does not exist yet."""
    col = Collection(spark, root)
    return catalog.pending_slides(col.table("manifest_sheet"), col.headers, overwrite)


def merge_manifest(spark: SparkSession, root: str, append: bool = True, prefer: str = "existing") -> DataFrame:
    """Freshly listed slides merged into the edited sheet, keeping the user's edits."""
    col = Collection(spark, root)
    found = catalog.discover_slides(col.table("slide_files"))
    return catalog.merge_manifest(found, col.table("manifest_sheet"), append, prefer)


def build_manifest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """List raw slides, merge them into the sheet with found rows winning, and write the sheet.

    The merged sheet is written to ``out_path`` (by default a new work folder)
    as CSV with the header Filename, Path, Include, Rename.
    """
    from tessera.session import work_dir

    col = Collection(spark, root)
    found = catalog.discover_slides(col.table("slide_files"))
    merged = catalog.merge_manifest(found, col.table("manifest_sheet"), append=True, prefer="found")
    manifest_csv.write_manifest(merged, out_path or work_dir(spark, "manifest"))
    return merged


def read_manifest_csv(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Round trip of the sheet through CSV: written with a header, read back by header name.

    ``csv_path`` is the folder to write; by default a new folder under the
    session's work folder.
    """
    from tessera.session import work_dir

    col = Collection(spark, root)
    path = csv_path or work_dir(spark, "manifest-csv")
    manifest_csv.write_manifest(col.table("manifest_sheet"), path)
    return manifest_csv.read_manifest(spark, path)


def organize_groups(spark: SparkSession, root: str, converted: str = "/lab/converted") -> DataFrame:
    """Target subfolder path of every crop file, or the problems that block moving any file."""
    col = Collection(spark, root)
    return catalog.organize_groups(col.table("slide_files"), col.table("group_sheet"), converted)


def assign_groups(spark: SparkSession, root: str, converted: str = "/lab/converted") -> DataFrame:
    """Crop files that can be placed in exactly one group subfolder, with their target path."""
    col = Collection(spark, root)
    return catalog.assign_groups(col.table("slide_files"), col.table("group_sheet"), converted)


def flatten_groups(spark: SparkSession, root: str, converted: str = "/lab/converted") -> DataFrame:
    """Nested image files mapped back to the root folder; names already taken there are skipped."""
    return catalog.flatten_groups(Collection(spark, root).table("slide_files"), converted)


def series_metadata(spark: SparkSession, root: str, series: int = 2) -> DataFrame:
    """Typed key/value properties of one series from every scanner report."""
    return reports.series_metadata(Collection(spark, root).table("series_reports"), series)


def reports_missing_series(spark: SparkSession, root: str, series: int = 2) -> DataFrame:
    """Scanner reports that have no block for ``series``."""
    return reports.missing_series(Collection(spark, root).table("series_reports"), series)


def ome_images(spark: SparkSession, root: str) -> DataFrame:
    """One image row per store from its OME-XML: sizes, type, interleaving, planes, pixel size."""
    return Collection(spark, root).images


def ome_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels of every slide's first OME image: position, name, emission wavelength."""
    return Collection(spark, root).channels


def catalogue_slides(spark: SparkSession, root: str) -> DataFrame:
    """The slide catalogue: OME-XML sizes, type, pixel size and channel count, with the level count."""
    col = Collection(spark, root)
    img = col.images
    px = metadata.pixel_size_x(col.headers)
    n_ch = metadata.channel_count(col.headers)
    levels = col.level_counts
    return (
        col.headers.select("image_id", "path", "format", "series")
        .join(img, "image_id", "left")
        .join(px, "image_id", "left")
        .join(n_ch, "image_id", "left")
        .join(levels, "image_id", "left")
        .select(
            "image_id", "path", "format", "series", "dtype", "size_t", "size_c", "size_z", "size_y", "size_x",
            "pixel_um",
            "pixel_unit",
            F.col("n_channels").cast("int").alias("n_channels"),
            F.col("num_levels").cast("long").alias("num_levels"),
        )
    )


def slide_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels of every slide: from its OME-XML, or ``Channel <c>`` per channel in its chunks without XML."""
    col = Collection(spark, root)
    no_xml = col.headers.filter(F.col("ome_xml").isNull()).select("image_id")
    seen = col.tiles.select("image_id", "c").distinct().join(no_xml, "image_id", "left_semi")
    generic = seen.select(
        "image_id", "c", F.concat(F.lit("Channel "), F.col("c").cast("string")).alias("name"),
        F.lit(None).cast("double").alias("emission_nm"),
    )
    return col.channels.unionByName(generic)


def channel_colors(spark: SparkSession, root: str, palette: str = "basic") -> DataFrame:
    """A display colour name for every channel from its emission wavelength."""
    ch = slide_channels(spark, root)
    return ch.select("image_id", "c", "name", "emission_nm",
                     colors.wavelength_color(F.col("emission_nm"), palette).alias("color"))


def channel_rgb(spark: SparkSession, root: str) -> DataFrame:
    """An RGB colour (0..1 per component) for every channel from a spectral map over 400..700 nm."""
    ch = slide_channels(spark, root)
    rgb = colors.wavelength_rgb(F.col("emission_nm"))
    return ch.select("image_id", "c", "name", "emission_nm", rgb[0].alias("r"), rgb[1].alias("g"), rgb[2].alias("b"))


def label_channels(spark: SparkSession, root: str, strip: str = "KSS ", prefix: str | None = None) -> DataFrame:
    """Channel labels for merged images: the slide's round token, a space, the cleaned stain name."""
    ch = Collection(spark, root).channels
    return ch.select("image_id", "c", colors.channel_label(F.col("image_id"), F.col("name"), strip, prefix).alias("label"))


def multiscales_json(spark: SparkSession, root: str) -> DataFrame:
    """OME-NGFF 0.4 multiscales description of every slide's pyramid: level paths, axes and scales."""
    col = Collection(spark, root)
    n = F.coalesce(F.col("num_levels"), F.lit(1)).cast("int")
    levels = F.sequence(F.lit(0), n - 1)
    df = col.headers.select("image_id").join(col.level_counts, "image_id", "left")
    return df.select(
        "image_id",
        F.lit("0.4").alias("version"),
        F.array(*[F.lit(a) for a in "tczyx"]).alias("axes"),
        F.array(*[F.lit(a) for a in ("time", "channel", "space", "space", "space")]).alias("axis_types"),
        F.transform(levels, lambda k: k.cast("string")).alias("paths"),
        F.transform(
            levels,
            lambda k: F.array(F.lit(1.0), F.lit(1.0), F.lit(1.0), F.pow(F.lit(2.0), k), F.pow(F.lit(2.0), k)),
        ).alias("scales"),
    )


def multiscales_document(spark: SparkSession, root: str) -> DataFrame:
    """The multiscales description of every slide as the JSON text stored in a Zarr group."""
    m = multiscales_json(spark, root)
    axes = F.transform(F.arrays_zip("axes", "axis_types"), lambda a: F.struct(a["axes"].alias("name"), a["axis_types"].alias("type")))
    datasets = F.transform(
        F.arrays_zip("paths", "scales"),
        lambda d: F.struct(
            d["paths"].alias("path"),
            F.array(F.struct(F.lit("scale").alias("type"), d["scales"].alias("scale"))).alias("coordinateTransformations"),
        ),
    )
    doc = F.struct(F.array(F.struct(F.col("version"), axes.alias("axes"), datasets.alias("datasets"))).alias("multiscales"))
    return m.select("image_id", F.to_json(doc).alias("zattrs"))


def registration_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group sheet rows with a usable subfolder, one per (file_name, subfolder)."""
    sheet = Collection(spark, root).table("group_sheet")
    return sheet.filter(~catalog.is_blank(F.col("subfolder"))).select("file_name", "subfolder").distinct()


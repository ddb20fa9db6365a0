"""Image and channel metadata parsed from the OME-XML of each store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import ome


def _with_pixels(headers: DataFrame) -> DataFrame:
    xml = ome.repair_units(F.col("ome_xml"))
    image = ome.first_image(xml)
    return headers.withColumn("_image", image).withColumn("_pixels", ome.pixels_tag(F.col("_image")))


def ome_images(headers: DataFrame) -> DataFrame:
    """One row per store: sizes, pixel type, interleaving and plane count of its first image."""
    p = F.col("_pixels")
    return _with_pixels(headers).select(
        "image_id",
        ome.attribute(p, "Type").alias("dtype"),
        ome.int_attribute(p, "SizeT").alias("size_t"),
        ome.int_attribute(p, "SizeC").alias("size_c"),
        ome.int_attribute(p, "SizeZ").alias("size_z"),
        ome.int_attribute(p, "SizeY").alias("size_y"),
        ome.int_attribute(p, "SizeX").alias("size_x"),
        ome.bool_attribute(p, "Interleaved").alias("interleaved"),
        F.when(F.col("_image").isNotNull(), ome.plane_count(F.col("_image"))).alias("n_planes"),
        ome.double_attribute(p, "PhysicalSizeY").alias("physical_size_y"),
        ome.double_attribute(p, "PhysicalSizeX").alias("physical_size_x"),
        F.coalesce(ome.attribute(p, "PhysicalSizeXUnit"), ome.attribute(p, "PhysicalSizeYUnit")).alias(
            "physical_unit"
        ),
    )


def ome_channels(headers: DataFrame) -> DataFrame:
    """One row per ``Channel`` of each store's first image: position, name, emission wavelength."""
    tags = _with_pixels(headers).select(
        "image_id", F.posexplode(ome.channel_tags(F.col("_image"))).alias("c", "_tag")
    )
    tag = F.col("_tag")
    return tags.select(
        "image_id",
        F.col("c").cast("int").alias("c"),
        ome.attribute(tag, "Name").alias("name"),
        ome.double_attribute(tag, "EmissionWavelength").alias("emission_nm"),
    )


def pixel_size_x(headers: DataFrame) -> DataFrame:
    """PhysicalSizeX of the first image and its unit (micrometre spelling repaired)."""
    p = F.col("_pixels")
    return _with_pixels(headers).select(
        "image_id",
        ome.double_attribute(p, "PhysicalSizeX").alias("pixel_um"),
        ome.attribute(p, "PhysicalSizeXUnit").alias("pixel_unit"),
    )


def channel_count(headers: DataFrame) -> DataFrame:
    """Number of ``Channel`` elements of the first image, null without metadata."""
    return _with_pixels(headers).select(
        "image_id",
        F.when(F.col("_image").isNotNull(), F.size(ome.channel_tags(F.col("_image")))).alias("n_channels"),
    )


def crop_xml(xml: "F.Column", size_y: "F.Column", size_x: "F.Column", dtype: str = "uint16") -> "F.Column":
    """The parent's OME-XML rewritten for a crop of ``size_y`` by ``size_x`` pixels.

    In the first image's ``Pixels`` tag SizeY and SizeX become the crop's
    sides, Type the output type and Interleaved ``false``; every ``Plane``
    element of the first image is removed.  Everything else is kept.
    """
    image = ome.first_image(xml)
    pixels = ome.pixels_tag(image)

    def set_attr(tag, name, value):
        pattern = r"(\s" + name + r'\s*=\s*")[^"]*(")'
        return F.when(
            tag.rlike(r"\s" + name + r'\s*=\s*"'),
            F.regexp_replace(tag, pattern, F.concat(F.lit("$1"), value, F.lit("$2"))),
        ).otherwise(F.regexp_replace(tag, r"^<Pixels", F.concat(F.lit("<Pixels "), F.lit(name), F.lit('="'), value, F.lit('"'))))

    new_pixels = set_attr(pixels, "SizeY", size_y.cast("string"))
    new_pixels = set_attr(new_pixels, "SizeX", size_x.cast("string"))
    new_pixels = set_attr(new_pixels, "Type", F.lit(dtype))
    new_pixels = set_attr(new_pixels, "Interleaved", F.lit("false"))
    new_image = F.replace(image, pixels, new_pixels)
    new_image = F.regexp_replace(new_image, r"(?s)<Plane[\s/>]([^>]*/>|[^>]*>.*?</Plane>)", "")
    return F.replace(xml, image, new_image)

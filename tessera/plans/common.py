"""Inputs shared by the jobs: tables of one collection folder and derived geometry."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import chunks, metadata, regions, reports
from tessera.session import checkpointed, ship_package
from tessera.sources.tables import read_table


class Collection:
    """The tables of one collection folder and what every pixel job derives from them."""

    def __init__(self, spark: SparkSession, root: str):
        ship_package(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def tiles(self) -> DataFrame:
        return self.table("slide_tiles")

    @cached_property
    def headers(self) -> DataFrame:
        return self.table("slide_headers")

    @cached_property
    def distinct_tiles(self) -> DataFrame:
        return chunks.distinct_chunks(self.tiles)

    @cached_property
    def grid(self) -> DataFrame:
        """Per plane present in the chunks: size_y, size_x, chunk_h, chunk_w (computed once per collection)."""
        return checkpointed(chunks.plane_geometry(self.tiles.select("image_id", "level", "t", "c", "z", "y0", "x0", "h", "w"),
                                                 self.headers))

    @cached_property
    def slide_sizes(self) -> DataFrame:
        """Level-0 size per known slide: OME-XML sizes, else the extent of its chunks."""
        ext = (
            self.tiles.filter(F.col("level") == 0)
            .groupBy("image_id")
            .agg(F.max(F.col("y0") + F.col("h")).alias("ext_y"), F.max(F.col("x0") + F.col("w")).alias("ext_x"))
        )
        g = chunks.slide_geometry(self.headers).join(ext, "image_id", "left")
        return checkpointed(g.select(
            "image_id",
            F.coalesce("xml_size_y", "ext_y").cast("int").alias("size_y"),
            F.coalesce("xml_size_x", "ext_x").cast("int").alias("size_x"),
            F.col("chunk_h").cast("int").alias("chunk_h"),
            F.col("chunk_w").cast("int").alias("chunk_w"),
        ))

    @cached_property
    def slide_grid(self) -> DataFrame:
        """image_id, chunk_h, chunk_w: the declared chunk size, else the largest level-0 chunk seen."""
        seen = (
            self.tiles.filter(F.col("level") == 0)
            .groupBy("image_id")
            .agg(F.max("h").alias("max_h"), F.max("w").alias("max_w"))
        )
        return seen.join(self.headers.select("image_id", "chunk_h", "chunk_w"), "image_id", "left").select(
            "image_id",
            F.coalesce("chunk_h", "max_h").cast("int").alias("chunk_h"),
            F.coalesce("chunk_w", "max_w").cast("int").alias("chunk_w"),
        )

    @cached_property
    def planes(self) -> DataFrame:
        """Level-0 planes (image_id, t, c, z) present in the chunks."""
        return self.tiles.filter(F.col("level") == 0).select("image_id", "t", "c", "z").distinct()

    @cached_property
    def regions(self) -> DataFrame:
        return regions.read_regions(self.table("region_files"))

    @cached_property
    def boxes(self) -> DataFrame:
        """Regions clamped to their slide, empty ones dropped (computed once per collection)."""
        return checkpointed(regions.clamp_regions(self.regions, self.slide_sizes))

    @cached_property
    def images(self) -> DataFrame:
        return metadata.ome_images(self.headers)

    @cached_property
    def channels(self) -> DataFrame:
        return metadata.ome_channels(self.headers)

    @cached_property
    def level_counts(self) -> DataFrame:
        """image_id, num_levels: Resolutions of series 2 from the slide's scanner report."""
        return reports.level_counts(self.table("series_reports"))

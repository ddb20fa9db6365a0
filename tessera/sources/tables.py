"""Reading the catalogue and tile tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "slide_tiles",
    "slide_headers",
    "series_reports",
    "slide_files",
    "manifest_sheet",
    "region_files",
    "annotation_shapes",
    "group_sheet",
    "correction_recipes",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Catalog:
    """Lazy access to the tables of one collection folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

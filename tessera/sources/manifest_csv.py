"""The slide sheet as CSV: written with a header, read back by header name with explicit types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schema import MANIFEST_SCHEMA

# Header names of the sheet file and the columns they map to.
SHEET_HEADER = {"Filename": "filename", "Path": "path", "Include": "include", "Rename": "rename"}

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true"}


def write_manifest(sheet: DataFrame, path: str) -> None:
    """Write the sheet as CSV with the header Filename, Path, Include, Rename (replacing ``path``).

    Empty strings are written quoted so that they stay distinct from nulls.
    """
    out = sheet.select(*[F.col(c).alias(h) for h, c in SHEET_HEADER.items()])
    (out.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("emptyValue", '""').option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The sheet at ``path`` by header name in any column order; an empty template when absent.

    Every column is read as text and cast explicitly; an empty or null
    rename reads back as null.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    text_schema = T.StructType([T.StructField(h, T.StringType()) for h in SHEET_HEADER])
    raw = (spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .schema(text_schema).csv(path))
    inc = F.lower(F.trim(F.col("Include")))
    return raw.select(
        F.col("Filename").alias("filename"),
        F.col("Path").alias("path"),
        F.when(inc == "true", F.lit(True)).when(inc == "false", F.lit(False)).alias("include"),
        F.when(F.col("Rename") != "", F.col("Rename")).alias("rename"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)

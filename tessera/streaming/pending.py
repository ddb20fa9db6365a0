"""Pending slides kept up to date from a stream of folder listings.

Listing runs arrive as Parquet files in a folder (rows of path,
size_bytes, modified_at, listed_at).  Each micro-batch keeps only raw
slide files, appends them to the ``found`` table under a folder named by
the batch id (rewritten, not duplicated, when a batch is replayed after a
failure), and then rewrites the ``pending`` table from everything found so
far, the slide sheet and the converted slides.  The found table holds one
row per listed slide file per batch, so it grows with the number of slides,
not with the number of listing runs; repeated and re-listed files add
nothing to the result.  Restarting with the same checkpoint folder resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import catalog

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])


def pending_from_found(found: DataFrame, sheet: DataFrame, headers: DataFrame) -> DataFrame:
    """Pending rows from found slide rows: merged into the sheet with found rows winning, then not yet converted."""
    merged = catalog.merge_manifest(found.dropDuplicates(["path"]), sheet, append=True, prefer="found")
    return catalog.pending_slides(merged, headers, overwrite=False).dropDuplicates(["filename", "path"])


def start(spark: SparkSession, listing_dir: str, sheet: DataFrame, headers: DataFrame, out_dir: str,
          checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; returns the StreamingQuery.  Results land in ``out_dir``/pending.

    Rows of a listing run may arrive late or out of order: the result is
    recomputed from all slides found so far, so arrival order does not matter.
    """
    out = out_dir.rstrip("/")
    listings = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(listing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found_now = catalog.discover_slides(batch.select("path"))
        found_now.write.mode("overwrite").parquet(f"{out}/found/batch={batch_id}")
        found = batch.sparkSession.read.parquet(f"{out}/found").select("filename", "path", "include", "rename")
        pending = pending_from_found(found, sheet, headers)
        pending.write.mode("overwrite").parquet(f"{out}/pending/batch={batch_id}")
        pending.sparkSession.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{out}/committed/batch={batch_id}")

    writer = listings.select("path").writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_pending(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pending table written by the last committed batch."""
    out = out_dir.rstrip("/")
    last = spark.read.parquet(f"{out}/committed").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out}/pending/batch={last}").select("filename", "path", "image_name")

"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tessera",
                  rows_per_batch: int = 256) -> SparkSession:
    """A local session tuned for wide pixel rows (small Arrow and Parquet batches).

    One chunk row holds up to chunk_h x chunk_w pixels (4 MB for 1024 x 1024
    int32), so Arrow and Parquet batches are kept to ``rows_per_batch`` rows;
    on a cluster with 1024-pixel chunks use about 16, and size
    ``spark.sql.shuffle.partitions`` to the pixel volume (about one
    partition per 128-256 MB of chunks; adaptive execution coalesces
    small ones and splits skewed ones).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
        .config("spark.sql.parquet.columnarReaderBatchSize", str(max(rows_per_batch, 1024)))
        .getOrCreate()
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for outputs of one job run, under the cluster's checkpoint folder.

    The checkpoint folder is read from the session (``spark.checkpoint.dir``
    or the context's checkpoint directory).  Only when neither is set, as in
    local runs, a new local folder is made and registered as the checkpoint
    folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        return f"{base.rstrip('/')}/{name}-{os.getpid()}-{next(_counter)}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


def checkpointed(df):
    """``df`` computed once and stored in the session's checkpoint folder, its lineage cut.

    The folder is the cluster's ``spark.checkpoint.dir`` when set; only
    when none is set (local runs) is a local one made (see ``work_dir``).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
        else:
            work_dir(spark, "checkpoint")
    return df.checkpoint(eager=True)


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session (once per context).

    A cluster where the package is installed on every node needs nothing;
    otherwise the package is zipped and added to the context's Python files.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="tessera-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)

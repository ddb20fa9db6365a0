"""OME-XML of written stores and files: the sidecar of an OME-Zarr store or the description of an OME-TIFF.

``read_ome_xml`` returns (image_id, ome_xml) rows, the same shape as the
``ome_xml`` column of the headers table, so ``ome_images`` and
``ome_channels`` apply unchanged.  The mis-decoded micrometre sign is
repaired on the way in.  Each sidecar or TIFF header is read in the task
that owns its row; nothing is listed or collected on the driver.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import ome
from tessera.sources import tiff
from tessera.sources.files import _fs

SIDECAR = "OME/METADATA.ome.xml"


def _sidecar_reader():
    schema = pa.schema([pa.field("image_id", pa.string()), pa.field("ome_xml", pa.string())])

    def fn(batches):
        for batch in batches:
            out = {"image_id": [], "ome_xml": []}
            for image_id, path in zip(batch.column("image_id").to_pylist(), batch.column("path").to_pylist()):
                text = None
                try:
                    fs, p = _fs(f"{path.rstrip('/')}/{SIDECAR}")
                    with fs.open_input_stream(p) as f:
                        text = f.read().decode("utf-8", "replace")
                except (FileNotFoundError, OSError):
                    text = None
                out["image_id"].append(image_id)
                out["ome_xml"].append(text)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return fn


def read_ome_xml(items: DataFrame) -> DataFrame:
    """(image_id, ome_xml) for items (image_id, path, format) of format 'ome-zarr' or 'ome-tiff'.

    An item whose metadata cannot be read gets a null ``ome_xml``.
    """
    zarr_items = items.filter(F.col("format") == "ome-zarr").select("image_id", "path")
    sidecars = zarr_items.mapInArrow(_sidecar_reader(), "image_id string, ome_xml string")
    tiff_items = items.filter(F.col("format") == "ome-tiff").select("image_id", "path")
    desc = tiff.tiff_index(tiff_items).filter(F.col("description").isNotNull()).select(
        "image_id", F.col("description").alias("ome_xml"))
    from_tiff = tiff_items.select("image_id").join(desc, "image_id", "left")
    both = sidecars.unionByName(from_tiff)
    return both.select("image_id", ome.repair_units(F.col("ome_xml")).alias("ome_xml"))

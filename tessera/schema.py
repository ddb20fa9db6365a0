"""Column names and schemas shared by every operator."""

from pyspark.sql import types as T

# A plane is one 2-D image: slide, pyramid level, time point, channel, depth.
PLANE = ["image_id", "level", "t", "c", "z"]
# A chunk is identified by its plane and its position on the plane's chunk grid.
KEY = PLANE + ["ty", "tx"]
GEOMETRY = ["y0", "x0", "h", "w"]
TILE_COLUMNS = KEY + GEOMETRY + ["px"]

TILE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "image_id" else T.IntegerType()) for n in KEY + GEOMETRY]
    + [T.StructField("px", T.ArrayType(T.IntegerType()))]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("region_index", T.IntegerType()),
        T.StructField("ymin", T.IntegerType()),
        T.StructField("ymax", T.IntegerType()),
        T.StructField("xmin", T.IntegerType()),
        T.StructField("xmax", T.IntegerType()),
    ]
)

MANIFEST_COLUMNS = ["filename", "path", "include", "rename"]
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("include", T.BooleanType()),
        T.StructField("rename", T.StringType()),
    ]
)

"""Typed series properties from the text reports of probing raw scanner files.

A report is split into lines; a block starts at a line ``Series #<n> :``
and runs to the next one or the end.  A repeated block number replaces the
earlier block, and a repeated key keeps its last value.  Each report's
lines are ordered by a window over that report alone, so reports are
processed in parallel and none is gathered whole on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HEADER = r"^Series #(\d+) :"
_WS = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space, tabs and carriage returns included."""
    return F.regexp_replace(c, _WS, "")


def value_types(value: Column) -> list[Column]:
    """value_type, bool_value, long_value, double_value of a property's text."""
    low = F.lower(value)
    is_bool = low.isin("true", "false")
    is_long = value.rlike(r"^-?\d+$")
    is_double = value.rlike(r"^-?\d+\.\d+$")
    vtype = F.when(is_bool, "boolean").when(is_long, "long").when(is_double, "double").otherwise("string")
    return [
        vtype.alias("value_type"),
        F.when(is_bool, low == "true").alias("bool_value"),
        F.when(is_long, value.try_cast("bigint")).alias("long_value"),
        F.when(is_double & ~is_long, value.try_cast("double")).alias("double_value"),
    ]


def _lines(reports: DataFrame) -> DataFrame:
    lines = reports.select("path", F.posexplode(F.split(F.col("report"), "\n")).alias("pos", "raw"))
    lines = lines.select("path", "pos", strip(F.col("raw")).alias("line"))
    header = F.col("line").rlike(_HEADER)
    lines = lines.select(
        "path", "pos", "line", header.alias("is_header"),
        F.when(header, F.regexp_extract("line", _HEADER, 1).cast("int")).alias("hdr_series"),
        F.when(header, F.col("pos")).alias("hdr_pos"),
    )
    w = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.select(
        "path", "pos", "line", "is_header",
        F.last("hdr_series", ignorenulls=True).over(w).alias("series"),
        F.last("hdr_pos", ignorenulls=True).over(w).alias("block"),
    )


def series_metadata(reports: DataFrame, series: int = 2) -> DataFrame:
    """One row per report and key of the chosen series block, with typed values."""
    lines = _lines(reports).filter(F.col("series") == series)
    chosen = lines.groupBy("path").agg(F.max("block").alias("chosen"))
    body = lines.join(chosen, "path").filter((F.col("block") == F.col("chosen")) & ~F.col("is_header"))
    at = F.instr(F.col("line"), " = ")
    kv = body.filter((F.col("line") != "") & (F.col("line") != "-----") & (at > 0)).select(
        "path", "pos",
        strip(F.substring(F.col("line"), F.lit(1), at - 1)).alias("key"),
        strip(F.expr("substring(line, instr(line, ' = ') + 3)")).alias("value"),
    ).filter((F.col("key") != "") & (F.col("value") != ""))
    last = kv.groupBy("path", "key").agg(F.max_by("value", "pos").alias("value"))
    return last.select("path", "key", "value", *value_types(F.col("value")))


def missing_series(reports: DataFrame, series: int = 2) -> DataFrame:
    """Paths of reports without a block for ``series``."""
    has = _lines(reports).filter(F.col("is_header") & (F.col("series") == series)).select("path").distinct()
    return reports.select("path").join(has, "path", "left_anti")


def level_counts(reports: DataFrame) -> DataFrame:
    """image_id (file stem of the report) and num_levels (Resolutions of series 2)."""
    props = series_metadata(reports, 2).filter(F.col("key") == "Resolutions")
    named = props.select(
        F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.vsi$", "").alias("image_id"),
        "path",
        F.col("long_value").alias("num_levels"),
    )
    return named.groupBy("image_id").agg(F.min_by("num_levels", "path").alias("num_levels"))

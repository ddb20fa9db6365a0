"""tessera: whole-slide microscopy images as Spark DataFrames of pixel chunks.

A slide collection is one ``tiles`` table: one row per chunk of a plane
``(image_id, level, t, c, z)``, keyed by its grid position ``(ty, tx)``,
with its origin ``(y0, x0)``, true size ``(h, w)`` and row-major pixels
``px``.  Operators take and return DataFrames so that a whole collection
of slides is processed by one Spark plan.
"""

from tessera.schema import KEY, PLANE, TILE_COLUMNS

__all__ = ["KEY", "PLANE", "TILE_COLUMNS"]

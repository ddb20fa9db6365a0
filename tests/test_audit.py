"""The audit of slides counts chunks, repeats, holes and regions by name."""

from tessera.operators import catalog


def test_audit_of_a_damaged_slide(spark):
    names = "filename string, include boolean"
    slides = spark.createDataFrame([("a", True), ("b", True)], names)
    sheet = spark.createDataFrame([("a", False), ("a", True), ("c", None), (None, True)], names)
    # Slide a has 2 x 3 chunks; one arrives twice, one without pixels, one too short and one beyond the slide.
    images = spark.createDataFrame([("a", 1, 1, 1, 4, 5, 2, 2), ("d", 1, None, 1, 4, 5, 2, 2)],
                                   "image_id string, size_t int, size_c int, size_z int, size_y int, size_x int, chunk_h int, chunk_w int")
    chunks = [("a", 0, 0, [1, 2, 3, 4]), ("a", 0, 0, [1, 2, 3, 4]), ("a", 0, 1, None), ("a", 1, 0, [1]), ("a", 2, 0, [1, 2, 3, 4]), ("d", 0, 0, [1, 2, 3, 4])]
    tiles = spark.createDataFrame([(i, 0, 0, 0, 0, ty, tx, 2, 2, px) for i, ty, tx, px in chunks],
                                  "image_id string, level int, t int, c int, z int, ty int, tx int, h int, w int, px array<int>")
    regions = spark.createDataFrame([("a",), ("a",), ("e",)], "image_id string")
    got = {r[0]: tuple(r)[1:] for r in catalog.audit_slides(slides, sheet, images, tiles, regions, regions.limit(1)).collect()}
    assert got == {
        "a": (True, True, True, 6, 4, 3, 2, 2, 1),
        "b": (True, False, False, None, 0, None, 0, 0, 0),
        "c": (False, False, False, None, 0, None, 0, 0, 0),
        "d": (False, False, True, None, 1, None, 0, 0, 0),
        "e": (False, False, False, None, 0, None, 0, 1, 0),
    }

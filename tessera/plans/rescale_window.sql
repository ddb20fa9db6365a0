-- Every distinct chunk clipped to the 'window_8bit' recipe's input window and mapped onto its output range.
WITH r AS (
  SELECT in_low AS lo, in_high AS hi, CASE out_range WHEN 'uint8' THEN 255 ELSE 65535 END AS top
  FROM correction_recipes WHERE recipe_id = 'window_8bit' AND step = 0 LIMIT 1
), t AS (
  SELECT DISTINCT * FROM slide_tiles
)
SELECT t.image_id, t.level, t.t, t.c, t.z, t.ty, t.tx, t.y0, t.x0, t.h, t.w,
       list_transform(t.px, lambda v: CASE WHEN r.lo = r.hi THEN least(greatest(v, r.lo), r.hi)
                                           ELSE CAST(floor((least(greatest(v, r.lo), r.hi) - r.lo) / (r.hi - r.lo) * r.top) AS INTEGER) END) AS px
FROM t CROSS JOIN r

-- Every distinct chunk stretched from its slide and channel's level-0 minimum..maximum onto 0..65535.
WITH t AS (
  SELECT DISTINCT * FROM slide_tiles
), lim AS (
  SELECT image_id, c, min(list_min(px)) AS lo, max(list_max(px)) AS hi
  FROM t WHERE level = 0 AND px IS NOT NULL AND len(px) > 0
  GROUP BY image_id, c
)
SELECT t.image_id, t.level, t.t, t.c, t.z, t.ty, t.tx, t.y0, t.x0, t.h, t.w,
       CASE WHEN t.px IS NULL THEN NULL
            WHEN l.lo = l.hi THEN t.px
            ELSE list_transform(t.px, lambda v: CAST(floor((v - l.lo) / (l.hi - l.lo) * 65535) AS INTEGER)) END AS px
FROM t LEFT JOIN lim l ON l.image_id = t.image_id AND l.c = t.c

-- Per slide, level 0, t and z: the sum over all channels at each pixel, one chunk per position present in
-- any channel (its geometry), copies once, absent and undecodable chunks as zeros; output channel 0.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) * FROM slide_tiles WHERE level = 0
), pos AS (
  SELECT image_id, t, z, ty, tx, any_value(y0) AS y0, any_value(x0) AS x0, max(h) AS h, max(w) AS w
  FROM t GROUP BY image_id, t, z, ty, tx
), vals AS (
  SELECT image_id, t, z, ty, tx, i, sum(v) AS v FROM (
    SELECT image_id, t, z, ty, tx, unnest(px) AS v, unnest(range(len(px))) AS i FROM t WHERE px IS NOT NULL
  ) GROUP BY image_id, t, z, ty, tx, i
), cells AS (
  SELECT image_id, t, z, ty, tx, y0, x0, h, w, unnest(range(h * w)) AS i FROM pos
)
SELECT c.image_id, 0 AS level, c.t, 0 AS c, c.z, c.ty, c.tx, c.y0, c.x0, c.h, c.w,
       list(CAST(coalesce(v.v, 0) AS INTEGER) ORDER BY c.i) AS px
FROM cells c LEFT JOIN vals v
  ON v.image_id = c.image_id AND v.t = c.t AND v.z = c.z AND v.ty = c.ty AND v.tx = c.tx AND v.i = c.i
GROUP BY c.image_id, c.t, c.z, c.ty, c.tx, c.y0, c.x0, c.h, c.w

-- Display-stretched channels packed as r*65536 + g*256 + b per pixel at t = 0, z = 0: a one-channel slide
-- is grey, otherwise channels 0, 1, 2 are red, green, blue; an absent chunk or channel counts 0; output c 0.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) *
  FROM slide_tiles WHERE level = 0 AND t = 0 AND z = 0
), tag AS (
  SELECT image_id,
         regexp_extract(regexp_extract(ome_xml, '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), xs AS (
  SELECT image_id,
         TRY_CAST(NULLIF(regexp_extract(p, '\sSizeY\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT) AS sy,
         TRY_CAST(NULLIF(regexp_extract(p, '\sSizeX\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT) AS sx
  FROM tag
), ext AS (
  SELECT image_id, c, max(y0 + h) AS ey, max(x0 + w) AS ex FROM t GROUP BY image_id, c
), planes AS (
  SELECT e.image_id, e.c, coalesce(x.sy, e.ey) * coalesce(x.sx, e.ex) AS n_total
  FROM ext e LEFT JOIN xs x USING (image_id)
), vals AS (
  SELECT image_id, c, unnest(px) AS v FROM t WHERE px IS NOT NULL
), present AS (
  SELECT image_id, c, count(*) AS n FROM vals GROUP BY image_id, c
), zeros AS (
  SELECT image_id, c, 0 AS v FROM (
    SELECT p.image_id, p.c, unnest(range(p.n_total - coalesce(q.n, 0))) AS i
    FROM planes p LEFT JOIN present q USING (image_id, c))
), allv AS (
  SELECT * FROM vals UNION ALL SELECT * FROM zeros
), lim AS (
  SELECT image_id, c, CAST(min(v) AS DOUBLE) AS lo, quantile_cont(v, 0.95) AS hi FROM allv GROUP BY image_id, c
), s8 AS (
  SELECT t.image_id, t.level, t.t, t.c, t.z, t.ty, t.tx, t.y0, t.x0, t.h, t.w,
         CASE WHEN t.px IS NULL THEN NULL
              WHEN l.hi = l.lo THEN list_transform(t.px, lambda v: CASE WHEN v > l.lo THEN 255 ELSE 0 END)
              ELSE list_transform(t.px, lambda v: CAST(floor(least(greatest((v - l.lo) / (l.hi - l.lo), 0.0), 1.0) * 255) AS INTEGER))
         END AS px
  FROM t JOIN lim l ON l.image_id = t.image_id AND l.c = t.c
), nc AS (
  SELECT image_id, count(DISTINCT c) AS nc FROM s8 GROUP BY image_id
), pos AS (
  SELECT image_id, level, t, z, ty, tx, max(y0) AS y0, max(x0) AS x0, max(h) AS h, max(w) AS w
  FROM s8 GROUP BY image_id, level, t, z, ty, tx
), cells AS (
  SELECT image_id, level, t, z, ty, tx, y0, x0, h, w, unnest(range(h * w)) AS i FROM pos
), chan AS (
  SELECT image_id, level, t, z, ty, tx, c, unnest(px) AS v, unnest(range(len(px))) AS i FROM s8 WHERE px IS NOT NULL
), rgb AS (
  SELECT l.image_id, l.level, l.t, l.z, l.ty, l.tx, l.y0, l.x0, l.h, l.w, l.i,
         CASE WHEN any_value(n.nc) = 1 THEN coalesce(max(v.v), 0) ELSE coalesce(max(v.v) FILTER (WHERE v.c = 0), 0) END AS r,
         CASE WHEN any_value(n.nc) = 1 THEN coalesce(max(v.v), 0) ELSE coalesce(max(v.v) FILTER (WHERE v.c = 1), 0) END AS g,
         CASE WHEN any_value(n.nc) = 1 THEN coalesce(max(v.v), 0) ELSE coalesce(max(v.v) FILTER (WHERE v.c = 2), 0) END AS b
  FROM cells l JOIN nc n ON n.image_id = l.image_id
  LEFT JOIN chan v ON v.image_id = l.image_id AND v.level = l.level AND v.t = l.t AND v.z = l.z
                  AND v.ty = l.ty AND v.tx = l.tx AND v.i = l.i
  GROUP BY l.image_id, l.level, l.t, l.z, l.ty, l.tx, l.y0, l.x0, l.h, l.w, l.i
)
SELECT image_id, level, t, 0 AS c, z, ty, tx, y0, x0, h, w,
       list(CAST(r * 65536 + g * 256 + b AS INTEGER) ORDER BY i) AS px
FROM rgb GROUP BY image_id, level, t, z, ty, tx, y0, x0, h, w

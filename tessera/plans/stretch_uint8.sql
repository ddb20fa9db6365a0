-- Every distinct level-0 chunk at t = 0, z = 0 stretched for display: lo = plane minimum, hi = its 0.95
-- percentile (absent chunks as zeros), value trunc(clip((v - lo) / (hi - lo), 0, 1) * 255), or 255 above lo
-- and 0 otherwise when hi = lo.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) *, coalesce(px, list_transform(range(h * w), lambda i: 0)) AS filled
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
)
SELECT t.image_id, t.level, t.t, t.c, t.z, t.ty, t.tx, t.y0, t.x0, t.h, t.w,
       CASE WHEN l.hi = l.lo THEN list_transform(t.filled, lambda v: CASE WHEN v > l.lo THEN 255 ELSE 0 END)
            ELSE list_transform(t.filled, lambda v: CAST(floor(least(greatest((v - l.lo) / (l.hi - l.lo), 0.0), 1.0) * 255) AS INTEGER))
       END AS px
FROM t JOIN lim l ON l.image_id = t.image_id AND l.c = t.c

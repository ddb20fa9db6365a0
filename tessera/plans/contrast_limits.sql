-- Exact display range per slide and channel of the level-0 plane at t=0, z=0:
-- copies once, absent and undecodable chunks as zeros, plane size from OME-XML else chunk extent.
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
)
SELECT image_id, c,
       CASE WHEN max(v) = 0 THEN 0.0 ELSE quantile_cont(v, 0.01) END AS lo,
       CASE WHEN max(v) = 0 THEN 1.0 ELSE quantile_cont(v, 0.995) END AS hi
FROM allv GROUP BY image_id, c

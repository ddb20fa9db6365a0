-- Full 256 x 256 windows (grid from the origin, wholly inside the plane) whose brightest value over
-- all channels at level 0, t = 0, z = 0 is above 0; copies once, absent chunks as zeros.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) *
  FROM slide_tiles WHERE level = 0 AND t = 0 AND z = 0 AND px IS NOT NULL
), tag AS (
  SELECT image_id,
         regexp_extract(regexp_extract(replace(ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), ext AS (
  SELECT image_id, c, max(y0 + h) AS ey, max(x0 + w) AS ex FROM t GROUP BY image_id, c
), sizes AS (
  SELECT e.image_id, e.c,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeY\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), e.ey) AS sy,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeX\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), e.ex) AS sx
  FROM ext e JOIN tag g USING (image_id)
), px AS (
  SELECT image_id, c, y0 + i // w AS y, x0 + i % w AS x, v FROM (
    SELECT image_id, c, y0, x0, w, unnest(px) AS v, unnest(range(len(px))) AS i FROM t
  )
)
SELECT p.image_id, CAST(p.y // 256 AS INTEGER) AS wy, CAST(p.x // 256 AS INTEGER) AS wx, CAST(max(p.v) AS INTEGER) AS max_value
FROM px p JOIN sizes s ON s.image_id = p.image_id AND s.c = p.c
WHERE (p.y // 256 + 1) * 256 <= s.sy AND (p.x // 256 + 1) * 256 <= s.sx
GROUP BY p.image_id, p.y // 256, p.x // 256
HAVING max(p.v) > 0

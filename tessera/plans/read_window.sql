-- The window rows 0..1023, columns 0..1023 of every level-0 plane with a chunk, clipped to the plane
-- (OME-XML size, else chunk extent), row-major; copies once, absent chunks as zeros.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) * FROM slide_tiles WHERE level = 0
), tag AS (
  SELECT image_id,
         regexp_extract(regexp_extract(replace(ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), planes AS (
  SELECT image_id, t, c, z, max(y0 + h) AS ey, max(x0 + w) AS ex FROM t GROUP BY image_id, t, c, z
), sizes AS (
  SELECT pl.image_id, pl.t, pl.c, pl.z,
         least(1024, coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeY\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), pl.ey)) AS wh,
         least(1024, coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeX\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), pl.ex)) AS ww
  FROM planes pl LEFT JOIN tag g ON g.image_id = pl.image_id
), px AS (
  SELECT image_id, t, c, z, y0 + i // w AS y, x0 + i % w AS x, v FROM (
    SELECT image_id, t, c, z, y0, x0, w, unnest(px) AS v, unnest(range(len(px))) AS i FROM t WHERE px IS NOT NULL
  )
), cells AS (
  SELECT image_id, t, c, z, wh, ww, yy, unnest(range(ww)) AS xx FROM (
    SELECT image_id, t, c, z, wh, ww, unnest(range(wh)) AS yy FROM sizes WHERE wh > 0 AND ww > 0
  )
)
SELECT l.image_id, l.t, l.c, l.z, CAST(l.wh AS INTEGER) AS h, CAST(l.ww AS INTEGER) AS w,
       list(CAST(coalesce(p.v, 0) AS INTEGER) ORDER BY l.yy, l.xx) AS px
FROM cells l LEFT JOIN px p ON p.image_id = l.image_id AND p.t = l.t AND p.c = l.c AND p.z = l.z AND p.y = l.yy AND p.x = l.xx
GROUP BY l.image_id, l.t, l.c, l.z, l.wh, l.ww

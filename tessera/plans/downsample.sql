-- One level (2) straight from level 0 by 4 x 4 block means: ceil(n / 4) per side, value floor(sum of the
-- block's in-plane pixels / 16); copies once, absent chunks as zeros; cut into the slide's chunk grid.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) * FROM slide_tiles WHERE level = 0
), tag AS (
  SELECT image_id, chunk_h, chunk_w,
         regexp_extract(regexp_extract(replace(ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), planes AS (
  SELECT image_id, t, c, z, max(y0 + h) AS ey, max(x0 + w) AS ex, max(h) AS mh, max(w) AS mw
  FROM t GROUP BY image_id, t, c, z
), sizes AS (
  SELECT pl.image_id, pl.t, pl.c, pl.z,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeY\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), pl.ey) AS sy,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeX\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), pl.ex) AS sx,
         coalesce(g.chunk_h, pl.mh) AS ch, coalesce(g.chunk_w, pl.mw) AS cw
  FROM planes pl LEFT JOIN tag g ON g.image_id = pl.image_id
), px AS (
  SELECT image_id, t, c, z, y0 + i // w AS y, x0 + i % w AS x, v FROM (
    SELECT image_id, t, c, z, y0, x0, w, unnest(px) AS v, unnest(range(len(px))) AS i FROM t WHERE px IS NOT NULL
  )
), dims AS (
  SELECT image_id, 2 AS k, t, c, z, ch, cw, (sy + 3) // 4 AS ny, (sx + 3) // 4 AS nx, sy, sx FROM sizes
  WHERE sy > 0 AND sx > 0
), blocks AS (
  SELECT d.image_id, d.k, d.t, d.c, d.z, p.y // 4 AS by, p.x // 4 AS bx, CAST(floor(sum(p.v) / 16) AS BIGINT) AS v
  FROM px p JOIN dims d ON d.image_id = p.image_id AND d.t = p.t AND d.c = p.c AND d.z = p.z
  WHERE p.y < d.sy AND p.x < d.sx
  GROUP BY d.image_id, d.k, d.t, d.c, d.z, p.y // 4, p.x // 4
), cells AS (
  SELECT image_id, k, t, c, z, ch, cw, ny, nx, yy, unnest(range(nx)) AS xx FROM (
    SELECT image_id, k, t, c, z, ch, cw, ny, nx, unnest(range(ny)) AS yy FROM dims
  )
), vals AS (
  SELECT l.image_id, l.k, l.t, l.c, l.z, l.ch, l.cw, l.ny, l.nx, l.yy, l.xx, coalesce(b.v, 0) AS v
  FROM cells l LEFT JOIN blocks b
    ON b.image_id = l.image_id AND b.k = l.k AND b.t = l.t AND b.c = l.c AND b.z = l.z AND b.by = l.yy AND b.bx = l.xx
)
SELECT image_id, CAST(k AS INTEGER) AS level, t, c, z,
       CAST(yy // ch AS INTEGER) AS ty, CAST(xx // cw AS INTEGER) AS tx,
       CAST(yy // ch * ch AS INTEGER) AS y0, CAST(xx // cw * cw AS INTEGER) AS x0,
       CAST(least(ch, ny - yy // ch * ch) AS INTEGER) AS h, CAST(least(cw, nx - xx // cw * cw) AS INTEGER) AS w,
       list(CAST(v AS INTEGER) ORDER BY yy, xx) AS px
FROM vals
GROUP BY image_id, k, t, c, z, yy // ch, xx // cw, ch, cw, ny, nx

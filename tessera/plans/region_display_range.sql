-- Per annotated region and channel: minimum and 0.95 percentile of the crop at t=0, z=0
-- after one zero-padded 2x2 mean (blocks counted from the crop origin).
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) *
  FROM slide_tiles WHERE level = 0
), tag AS (
  SELECT image_id,
         regexp_extract(regexp_extract(ome_xml, '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), ext AS (
  SELECT image_id, max(y0 + h) AS ey, max(x0 + w) AS ex FROM t GROUP BY image_id
), sizes AS (
  SELECT g.image_id,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeY\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), e.ey) AS sy,
         coalesce(TRY_CAST(NULLIF(regexp_extract(g.p, '\sSizeX\s*=\s*"\s*(-?\d+)\s*"', 1), '') AS BIGINT), e.ex) AS sx
  FROM tag g LEFT JOIN ext e USING (image_id)
), files AS (
  SELECT string_split(file_path, '/')[-2] AS image_id,
         regexp_replace(string_split(file_path, '/')[-1], '\.json$', '') AS region_id,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS js
  FROM region_files
), regions AS (
  SELECT image_id, region_id,
         (js->>'$.ymin')::BIGINT AS ymin, (js->>'$.ymax')::BIGINT AS ymax,
         (js->>'$.xmin')::BIGINT AS xmin, (js->>'$.xmax')::BIGINT AS xmax
  FROM files
  WHERE js IS NOT NULL
    AND json_type(js, '$.index') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.ymin') IN ('BIGINT', 'UBIGINT')
    AND json_type(js, '$.ymax') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.xmin') IN ('BIGINT', 'UBIGINT')
    AND json_type(js, '$.xmax') IN ('BIGINT', 'UBIGINT')
), boxes AS (
  SELECT r.image_id, r.region_id, greatest(r.ymin, 0) AS ya, least(r.ymax, s.sy) AS yb,
         greatest(r.xmin, 0) AS xa, least(r.xmax, s.sx) AS xb
  FROM regions r JOIN sizes s USING (image_id)
  WHERE greatest(r.ymin, 0) < least(r.ymax, s.sy) AND greatest(r.xmin, 0) < least(r.xmax, s.sx)
), chans AS (
  SELECT DISTINCT image_id, c FROM t WHERE t = 0 AND z = 0
), pix AS (
  SELECT image_id, c, y0 + i // w AS y, x0 + i % w AS x, v FROM (
    SELECT image_id, c, y0, x0, w, unnest(px) AS v, unnest(range(len(px))) AS i
    FROM t WHERE t = 0 AND z = 0 AND px IS NOT NULL)
), cells AS (
  SELECT b.image_id, b.region_id, ch.c, b.ya, b.xa, unnest(range(b.ya, b.yb)) AS y, b.xb
  FROM boxes b JOIN chans ch USING (image_id)
), cells2 AS (
  SELECT image_id, region_id, c, ya, xa, y, unnest(range(xa, xb)) AS x FROM cells
), half AS (
  SELECT k.image_id, k.region_id, k.c, (k.y - k.ya) // 2 AS hy, (k.x - k.xa) // 2 AS hx,
         floor(sum(coalesce(p.v, 0)) / 4) AS v
  FROM cells2 k LEFT JOIN pix p ON p.image_id = k.image_id AND p.c = k.c AND p.y = k.y AND p.x = k.x
  GROUP BY ALL
)
SELECT image_id, region_id, c, count(*) AS n_px, CAST(min(v) AS DOUBLE) AS lo,
       round(quantile_cont(v, 0.95), 6) AS hi
FROM half GROUP BY image_id, region_id, c

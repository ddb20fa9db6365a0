-- Every clamped region cut from level 0 of its slide at all planes, origin moved to (0, 0), cut into the
-- slide's chunk grid from the crop origin with every chunk present; copies once, absent chunks as zeros.
WITH t AS (
  SELECT DISTINCT ON (image_id, level, t, c, z, ty, tx) * FROM slide_tiles WHERE level = 0
), tag AS (
  SELECT image_id,
         regexp_extract(regexp_extract(replace(ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>'), '<Pixels[\s>][^>]*>') AS p
  FROM slide_headers
), ext AS (
  SELECT image_id, max(y0 + h) AS ey, max(x0 + w) AS ex FROM slide_tiles WHERE level = 0 GROUP BY image_id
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
  SELECT image_id, region_id, (js->>'$.index')::INTEGER AS region_index,
         (js->>'$.ymin')::BIGINT AS ymin, (js->>'$.ymax')::BIGINT AS ymax,
         (js->>'$.xmin')::BIGINT AS xmin, (js->>'$.xmax')::BIGINT AS xmax
  FROM files
  WHERE js IS NOT NULL
    AND json_type(js, '$.index') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.ymin') IN ('BIGINT', 'UBIGINT')
    AND json_type(js, '$.ymax') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.xmin') IN ('BIGINT', 'UBIGINT')
    AND json_type(js, '$.xmax') IN ('BIGINT', 'UBIGINT')
), boxes AS (
  SELECT r.image_id, r.region_id, r.region_index,
         CAST(greatest(r.ymin, 0) AS INTEGER) AS ymin, CAST(least(r.ymax, s.sy) AS INTEGER) AS ymax,
         CAST(greatest(r.xmin, 0) AS INTEGER) AS xmin, CAST(least(r.xmax, s.sx) AS INTEGER) AS xmax
  FROM regions r JOIN sizes s USING (image_id)
  WHERE greatest(r.ymin, 0) < least(r.ymax, s.sy) AND greatest(r.xmin, 0) < least(r.xmax, s.sx)
), grid AS (
  SELECT t.image_id, coalesce(any_value(h.chunk_h), max(t.h)) AS ch, coalesce(any_value(h.chunk_w), max(t.w)) AS cw
  FROM t LEFT JOIN slide_headers h ON h.image_id = t.image_id GROUP BY t.image_id
), planes AS (
  SELECT DISTINCT image_id, t, c, z FROM t
), px AS (
  SELECT image_id, t, c, z, y0 + i // w AS y, x0 + i % w AS x, v FROM (
    SELECT image_id, t, c, z, y0, x0, w, unnest(px) AS v, unnest(range(len(px))) AS i FROM t WHERE px IS NOT NULL
  )
), cells AS (
  SELECT image_id, region_id, ymin, xmin, ny, nx, ch, cw, t, c, z, yy, unnest(range(nx)) AS xx FROM (
    SELECT b.image_id, b.region_id, b.ymin, b.xmin, b.ymax - b.ymin AS ny, b.xmax - b.xmin AS nx, g.ch, g.cw,
           p.t, p.c, p.z, unnest(range(b.ymax - b.ymin)) AS yy
    FROM boxes b JOIN grid g ON g.image_id = b.image_id JOIN planes p ON p.image_id = b.image_id
  )
), vals AS (
  SELECT l.*, coalesce(p.v, 0) AS v
  FROM cells l LEFT JOIN px p ON p.image_id = l.image_id AND p.t = l.t AND p.c = l.c AND p.z = l.z
                             AND p.y = l.ymin + l.yy AND p.x = l.xmin + l.xx
)
SELECT image_id || '_' || region_id AS image_id, 0 AS level, t, c, z,
       CAST(yy // ch AS INTEGER) AS ty, CAST(xx // cw AS INTEGER) AS tx,
       CAST(yy // ch * ch AS INTEGER) AS y0, CAST(xx // cw * cw AS INTEGER) AS x0,
       CAST(least(ch, ny - yy // ch * ch) AS INTEGER) AS h, CAST(least(cw, nx - xx // cw * cw) AS INTEGER) AS w,
       list(CAST(v AS INTEGER) ORDER BY yy, xx) AS px
FROM vals
GROUP BY image_id, region_id, t, c, z, yy // ch, xx // cw, ch, cw, ny, nx

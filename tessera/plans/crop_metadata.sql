-- Metadata of every clamped crop: the parent's first OME image with the crop's sides, type uint16, not
-- interleaved and no planes, plus the parent's channel count; a parent without OME-XML is an error.
WITH tag AS (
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
), x AS (
  SELECT b.image_id, b.region_id, b.ymax - b.ymin AS sy, b.xmax - b.xmin AS sx, h.ome_xml,
         NULLIF(regexp_extract(replace(h.ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>'), '') AS image
  FROM boxes b JOIN slide_headers h ON h.image_id = b.image_id
), y AS (
  SELECT *, NULLIF(regexp_extract(image, '<Pixels[\s>][^>]*>'), '') AS p FROM x
)
SELECT image_id, region_id,
       CASE WHEN regexp_full_match(trim(CASE WHEN regexp_matches(p, '\sSizeT\s*=\s*"') THEN regexp_extract(p, '\sSizeT\s*=\s*"([^"]*)"', 1) END), '-?\d{1,9}') THEN CAST(trim(CASE WHEN regexp_matches(p, '\sSizeT\s*=\s*"') THEN regexp_extract(p, '\sSizeT\s*=\s*"([^"]*)"', 1) END) AS INTEGER) END AS size_t,
       CASE WHEN regexp_full_match(trim(CASE WHEN regexp_matches(p, '\sSizeC\s*=\s*"') THEN regexp_extract(p, '\sSizeC\s*=\s*"([^"]*)"', 1) END), '-?\d{1,9}') THEN CAST(trim(CASE WHEN regexp_matches(p, '\sSizeC\s*=\s*"') THEN regexp_extract(p, '\sSizeC\s*=\s*"([^"]*)"', 1) END) AS INTEGER) END AS size_c,
       CASE WHEN regexp_full_match(trim(CASE WHEN regexp_matches(p, '\sSizeZ\s*=\s*"') THEN regexp_extract(p, '\sSizeZ\s*=\s*"([^"]*)"', 1) END), '-?\d{1,9}') THEN CAST(trim(CASE WHEN regexp_matches(p, '\sSizeZ\s*=\s*"') THEN regexp_extract(p, '\sSizeZ\s*=\s*"([^"]*)"', 1) END) AS INTEGER) END AS size_z,
       CASE WHEN p IS NOT NULL THEN CAST(sy AS INTEGER) END AS size_y,
       CASE WHEN p IS NOT NULL THEN CAST(sx AS INTEGER) END AS size_x,
       CASE WHEN p IS NOT NULL THEN 'uint16' END AS dtype,
       CASE WHEN p IS NOT NULL THEN false END AS interleaved,
       CASE WHEN p IS NOT NULL THEN 0 END AS n_planes,
       CASE WHEN image IS NOT NULL THEN CAST(len(regexp_extract_all(image, '<Channel[\s/>][^>]*>')) AS INTEGER) END AS n_channels,
       CASE WHEN ome_xml IS NULL THEN 'missing metadata' END AS error
FROM y

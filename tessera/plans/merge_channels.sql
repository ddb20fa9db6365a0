-- Channel stack of each group's merged image: members' parent-slide channels labelled by round and stain,
-- ordered by file name and channel; the first of each label is kept and renumbered from 0.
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
), members AS (
  SELECT DISTINCT subfolder, file_name FROM group_sheet
  WHERE subfolder IS NOT NULL AND regexp_matches(subfolder, '\S')
), m AS (
  SELECT g.subfolder, g.file_name, b.image_id, CAST(b.ymax - b.ymin AS BIGINT) AS sy, CAST(b.xmax - b.xmin AS BIGINT) AS sx
  FROM members g JOIN boxes b ON g.file_name = b.image_id || '_' || b.region_id || '.ome.tiff'
), img AS (
  SELECT image_id, regexp_extract(ome_xml, '(?s)<Image[\s>].*?</Image>') AS image
  FROM slide_headers WHERE ome_xml IS NOT NULL
), tags AS (
  SELECT image_id, unnest(regexp_extract_all(image, '<Channel[\s/>][^>]*>')) AS tag,
         unnest(range(len(regexp_extract_all(image, '<Channel[\s/>][^>]*>')))) AS c
  FROM img
), named AS (
  SELECT image_id, CAST(c AS INTEGER) AS c,
         CASE WHEN regexp_matches(tag, '\sName\s*=\s*"') THEN
           replace(replace(replace(replace(replace(regexp_extract(tag, '\sName\s*=\s*"([^"]*)"', 1),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS name
  FROM tags
), labelled AS (
  SELECT image_id, c, CASE WHEN name IS NOT NULL THEN string_split(image_id, '_')[-1] || ' ' || replace(name, 'KSS ', '') END AS label
  FROM named
), chans AS (
  SELECT m.subfolder, m.file_name, l.c, l.label,
         row_number() OVER (PARTITION BY m.subfolder, l.label ORDER BY m.file_name, l.c) = 1 AS kept
  FROM m JOIN labelled l ON l.image_id = m.image_id
)
SELECT subfolder, file_name, c, label, kept,
       CASE WHEN kept THEN CAST(sum(CAST(kept AS INTEGER)) OVER (PARTITION BY subfolder ORDER BY file_name, c
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS new_c
FROM chans

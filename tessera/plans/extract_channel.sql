-- Distinct level-0 chunks of each slide's first channel named exactly 'DAPI' in its OME-XML.
WITH img AS (
  SELECT image_id, regexp_extract(replace(ome_xml, 'Âµm', 'µm'), '(?s)<Image[\s>].*?</Image>') AS image
  FROM slide_headers WHERE ome_xml IS NOT NULL
), tags AS (
  SELECT image_id, unnest(regexp_extract_all(image, '<Channel[\s/>][^>]*>')) AS tag,
         unnest(range(len(regexp_extract_all(image, '<Channel[\s/>][^>]*>')))) AS c
  FROM img
), named AS (
  SELECT image_id, c,
         CASE WHEN regexp_matches(tag, '\sName\s*=\s*"') THEN
           replace(replace(replace(replace(replace(regexp_extract(tag, '\sName\s*=\s*"([^"]*)"', 1),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS name
  FROM tags
), pick AS (
  SELECT image_id, min(c) AS c FROM named WHERE name = 'DAPI' GROUP BY image_id
)
SELECT DISTINCT t.image_id, t.level, t.t, t.c, t.z, t.ty, t.tx, t.y0, t.x0, t.h, t.w, t.px
FROM slide_tiles t JOIN pick p ON t.image_id = p.image_id AND t.c = p.c
WHERE t.level = 0

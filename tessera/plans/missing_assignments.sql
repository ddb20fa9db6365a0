-- Slides with no sheet row or only blank renames, and sheet filenames that name no slide.
WITH items AS (
  SELECT DISTINCT image_id AS name FROM slide_headers
), per AS (
  SELECT filename AS name, bool_or(rename IS NOT NULL AND regexp_matches(rename, '\S')) AS usable
  FROM manifest_sheet GROUP BY filename
)
SELECT i.name, 'no_row' AS problem FROM items i LEFT JOIN per p ON p.name = i.name WHERE p.name IS NULL
UNION ALL
SELECT i.name, 'blank' AS problem FROM items i JOIN per p ON p.name = i.name WHERE NOT p.usable
UNION ALL
SELECT p.name, 'no_item' AS problem FROM per p LEFT JOIN items i ON i.name = p.name WHERE i.name IS NULL

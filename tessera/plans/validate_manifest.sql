-- Every rule each sheet row breaks: blank path; for included rows blank, illegal or repeated rename.
WITH rep AS (
  SELECT rename FROM manifest_sheet WHERE include AND rename IS NOT NULL GROUP BY rename HAVING count(*) > 1
), rows AS (
  SELECT m.*, r.rename IS NOT NULL AS repeated
  FROM manifest_sheet m LEFT JOIN rep r ON m.rename = r.rename
)
SELECT filename, path, rename, 'path_missing' AS rule FROM rows
  WHERE path IS NULL OR NOT regexp_matches(path, '\S')
UNION ALL
SELECT filename, path, rename, 'rename_missing' FROM rows
  WHERE include AND (rename IS NULL OR NOT regexp_matches(rename, '\S'))
UNION ALL
SELECT filename, path, rename, 'rename_illegal' FROM rows
  WHERE include AND regexp_matches(rename, '[<>:"/\\|?*]')
UNION ALL
SELECT filename, path, rename, 'rename_repeated' FROM rows WHERE include AND repeated

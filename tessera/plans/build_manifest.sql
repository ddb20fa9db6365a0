-- Listed raw slides merged into the sheet, found rows first: per filename the found row with the smallest
-- path, else the sheet row with the smallest path.
WITH found AS (
  SELECT DISTINCT regexp_replace(string_split(path, '/')[-1], '\.vsi$', '') AS filename, path,
         TRUE AS include, CAST(NULL AS VARCHAR) AS rename
  FROM slide_files
  WHERE string_split(path, '/')[-1] LIKE '%.vsi'
    AND NOT starts_with(string_split(path, '/')[-1], '.')
    AND NOT regexp_matches(path, '/_[^/]*_/')
), f AS (
  SELECT filename, min(path) AS path, true AS include, CAST(NULL AS VARCHAR) AS rename FROM found GROUP BY filename
), e AS (
  SELECT filename, first(path ORDER BY path) AS path, first(include ORDER BY path) AS include,
         first(rename ORDER BY path) AS rename
  FROM manifest_sheet WHERE filename NOT IN (SELECT filename FROM found) GROUP BY filename
)
SELECT filename, path, include, rename FROM f
UNION ALL
SELECT filename, path, include, rename FROM e

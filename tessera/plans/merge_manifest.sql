-- Freshly listed raw slides merged into the edited sheet: a filename in the sheet keeps its sheet row with
-- the smallest path (edits kept); otherwise the found row with the smallest path.
WITH found AS (
  SELECT DISTINCT regexp_replace(string_split(path, '/')[-1], '\.vsi$', '') AS filename, path,
         TRUE AS include, CAST(NULL AS VARCHAR) AS rename
  FROM slide_files
  WHERE string_split(path, '/')[-1] LIKE '%.vsi'
    AND NOT starts_with(string_split(path, '/')[-1], '.')
    AND NOT regexp_matches(path, '/_[^/]*_/')
), existing AS (
  SELECT filename, first(path ORDER BY path) AS path, first(include ORDER BY path) AS include,
         first(rename ORDER BY path) AS rename
  FROM manifest_sheet GROUP BY filename
), fresh AS (
  SELECT filename, min(path) AS path, true AS include, CAST(NULL AS VARCHAR) AS rename
  FROM found WHERE filename NOT IN (SELECT filename FROM manifest_sheet) GROUP BY filename
)
SELECT filename, path, include, rename FROM existing
UNION ALL
SELECT filename, path, include, rename FROM fresh

-- Raw slide files: distinct paths ending '.vsi', not hidden, not inside a '_<stem>_' companion folder.
SELECT DISTINCT regexp_replace(string_split(path, '/')[-1], '\.vsi$', '') AS filename, path,
       TRUE AS include, CAST(NULL AS VARCHAR) AS rename
FROM slide_files
WHERE string_split(path, '/')[-1] LIKE '%.vsi'
  AND NOT starts_with(string_split(path, '/')[-1], '.')
  AND NOT regexp_matches(path, '/_[^/]*_/')

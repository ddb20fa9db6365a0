-- Crop files directly in /lab/converted with their subfolder target, or, when any file is unassigned, blank,
-- conflicting or already nested below the root, only those problems (target null).
WITH p AS (
  SELECT DISTINCT path FROM slide_files WHERE ends_with(path, '.ome.tiff')
), direct AS (
  SELECT path, string_split(path, '/')[-1] AS name FROM p
  WHERE path = '/lab/converted/' || string_split(path, '/')[-1]
), nested AS (
  SELECT path FROM p WHERE starts_with(path, '/lab/converted/') AND path <> '/lab/converted/' || string_split(path, '/')[-1]
), per AS (
  SELECT file_name AS name,
         max(CASE WHEN subfolder IS NULL OR NOT regexp_matches(subfolder, '\S') THEN 1 ELSE 0 END) AS blank,
         count(DISTINCT CASE WHEN subfolder IS NOT NULL AND regexp_matches(subfolder, '\S') THEN subfolder END) AS n,
         max(CASE WHEN subfolder IS NOT NULL AND regexp_matches(subfolder, '\S') THEN subfolder END) AS subfolder
  FROM group_sheet GROUP BY file_name
), checked AS (
  SELECT d.path, d.name, s.subfolder, k.problem
  FROM direct d LEFT JOIN per s ON s.name = d.name
  LEFT JOIN (VALUES ('unassigned'), ('conflict'), ('blank')) k(problem)
    ON CASE k.problem WHEN 'unassigned' THEN s.name IS NULL WHEN 'conflict' THEN s.n > 1 ELSE s.blank = 1 END
), problems AS (
  SELECT path, CAST(NULL AS VARCHAR) AS subfolder, CAST(NULL AS VARCHAR) AS target, problem FROM checked WHERE problem IS NOT NULL
  UNION ALL
  SELECT path, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'nested' FROM nested
)
SELECT * FROM problems
UNION ALL
SELECT path, subfolder, '/lab/converted/' || subfolder || '/' || name AS target, CAST(NULL AS VARCHAR) AS problem
FROM checked WHERE NOT EXISTS (SELECT 1 FROM problems)

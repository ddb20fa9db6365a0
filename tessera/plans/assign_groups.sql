-- Crop files directly in /lab/converted whose name has exactly one non-blank subfolder row, with their target.
WITH p AS (
  SELECT DISTINCT path FROM slide_files WHERE ends_with(path, '.ome.tiff')
), direct AS (
  SELECT path, string_split(path, '/')[-1] AS name FROM p
  WHERE path = '/lab/converted/' || string_split(path, '/')[-1]
), per AS (
  SELECT file_name AS name, count(*) AS n, max(subfolder) AS subfolder FROM group_sheet
  WHERE subfolder IS NOT NULL AND regexp_matches(subfolder, '\S') GROUP BY file_name
)
SELECT d.path, s.subfolder, '/lab/converted/' || s.subfolder || '/' || d.name AS target
FROM direct d JOIN per s ON s.name = d.name WHERE s.n = 1

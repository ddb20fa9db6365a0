-- Image files at or below /lab/converted mapped back to the root: per name the file already in the root wins,
-- else the smallest path; winners keep or move, the rest are skipped.
WITH p AS (
  SELECT DISTINCT path FROM slide_files WHERE ends_with(path, '.ome.tiff') AND starts_with(path, '/lab/converted/')
), c AS (
  SELECT path, string_split(path, '/')[-1] AS name, path = '/lab/converted/' || string_split(path, '/')[-1] AS direct FROM p
), win AS (
  SELECT name, first(path ORDER BY (NOT direct), path) AS winner FROM c GROUP BY name
)
SELECT c.path, c.name,
       CASE WHEN c.path = w.winner THEN '/lab/converted/' || c.name END AS target,
       CASE WHEN c.path = w.winner AND c.direct THEN 'keep' WHEN c.path = w.winner THEN 'move' ELSE 'skip' END AS action
FROM c JOIN win w ON w.name = c.name

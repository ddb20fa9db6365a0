-- Included sheet rows whose output name (non-blank rename, else filename) is not an existing slide.
SELECT filename, path,
       CASE WHEN rename IS NULL OR NOT regexp_matches(rename, '\S') THEN filename ELSE rename END AS image_name
FROM manifest_sheet
WHERE include
  AND (CASE WHEN rename IS NULL OR NOT regexp_matches(rename, '\S') THEN filename ELSE rename END)
      NOT IN (SELECT image_id FROM slide_headers)

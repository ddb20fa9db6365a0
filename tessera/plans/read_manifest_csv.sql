-- The sheet after a CSV round trip: the same rows, with empty renames read back as null.
SELECT filename, path, include, CASE WHEN rename = '' THEN NULL ELSE rename END AS rename
FROM manifest_sheet

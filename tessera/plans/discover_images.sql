-- Converted images to process: OME-TIFF files if any are listed, else OME-Zarr stores, sorted by name then path.
WITH p AS (
  SELECT DISTINCT path, string_split(path, '/')[-1] AS leaf FROM slide_files
), tif AS (
  SELECT path, leaf, regexp_replace(leaf, '\.ome\.tiff?$', '') AS image_id, 'ome-tiff' AS format FROM p
  WHERE regexp_matches(leaf, '\.ome\.tiff?$') AND NOT starts_with(leaf, '.')
), zarr AS (
  SELECT path, leaf, regexp_replace(leaf, '\.ome\.zarr$', '') AS image_id, 'ome-zarr' AS format FROM p
  WHERE regexp_matches(path, '\.ome\.zarr$')
), chosen AS (
  SELECT * FROM tif UNION ALL SELECT * FROM zarr WHERE NOT EXISTS (SELECT 1 FROM tif)
)
SELECT image_id, path, format,
       CAST(row_number() OVER (ORDER BY CAST(leaf AS BLOB), CAST(path AS BLOB)) AS INTEGER) AS rank
FROM chosen

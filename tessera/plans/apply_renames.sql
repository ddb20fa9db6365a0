-- Output name of every slide and matching sheet row: a non-blank rename, else the slide id.
SELECT h.image_id, m.path AS sheet_path,
       CASE WHEN m.rename IS NULL OR NOT regexp_matches(m.rename, '\S') THEN h.image_id ELSE m.rename END AS name
FROM slide_headers h LEFT JOIN manifest_sheet m ON m.filename = h.image_id

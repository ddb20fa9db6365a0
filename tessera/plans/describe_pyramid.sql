-- Per slide and stored level: extent, largest chunk, level count and distinct chunk count.
WITH lv AS (
  SELECT image_id, level, max(y0 + h) AS size_y, max(x0 + w) AS size_x, max(h) AS tile_h, max(w) AS tile_w,
         count(DISTINCT (t, c, z, ty, tx)) AS n_chunks
  FROM slide_tiles GROUP BY image_id, level
)
SELECT image_id, level, size_y, size_x, tile_h, tile_w,
       CAST(count(*) OVER (PARTITION BY image_id) AS INT) AS n_levels, n_chunks
FROM lv

-- Level-0 bounding boxes of drawn shapes (vertices scaled by 2^level, truncated), numbered per slide by drawing order.
WITH s AS (
  SELECT image_id, shape_pos, any_value(display_level) AS display_level, any_value(vertices) AS vertices
  FROM annotation_shapes GROUP BY image_id, shape_pos
), n AS (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY shape_pos) AS idx FROM s
), v AS (
  SELECT image_id, idx, display_level, unnest(vertices) AS p FROM n
)
SELECT image_id, printf('region_%03d', idx) AS region_id, CAST(idx AS INTEGER) AS region_index,
       CAST(min(trunc(p.y * pow(2, display_level))) AS INTEGER) AS ymin,
       CAST(max(trunc(p.y * pow(2, display_level))) AS INTEGER) AS ymax,
       CAST(min(trunc(p.x * pow(2, display_level))) AS INTEGER) AS xmin,
       CAST(max(trunc(p.x * pow(2, display_level))) AS INTEGER) AS xmax
FROM v
WHERE p IS NOT NULL AND p.y IS NOT NULL AND p.x IS NOT NULL
GROUP BY image_id, idx

-- Every distinct chunk with values below 10 set to 0; null pixels stay null.
SELECT DISTINCT image_id, level, t, c, z, ty, tx, y0, x0, h, w,
       list_transform(px, lambda v: CASE WHEN v < 10 THEN 0 ELSE v END) AS px
FROM slide_tiles

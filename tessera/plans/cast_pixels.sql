-- Every distinct chunk wrapped into uint8 (non-negative remainder mod 256).
SELECT DISTINCT image_id, level, t, c, z, ty, tx, y0, x0, h, w,
       list_transform(px, lambda v: ((v % 256) + 256) % 256) AS px
FROM slide_tiles

-- Every distinct chunk of level 0, t = 0, z = 0, all channels, null pixels included.
SELECT DISTINCT image_id, level, t, c, z, ty, tx, y0, x0, h, w, px
FROM slide_tiles
WHERE level = 0 AND t = 0 AND z = 0

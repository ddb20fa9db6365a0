-- One row per chunk key with the number of delivered copies.
SELECT image_id, level, t, c, z, ty, tx, any_value(y0) AS y0, any_value(x0) AS x0, any_value(h) AS h,
       any_value(w) AS w, any_value(px) AS px, count(*) AS copies
FROM slide_tiles GROUP BY image_id, level, t, c, z, ty, tx

-- OME-NGFF 0.4 multiscales of every slide: axes t, c, z, y, x, level paths 0..n-1 (n the Resolutions of its
-- scanner report's series 2, else 1) and per level the scale [1, 1, 1, 2^k, 2^k].
WITH props AS (
  SELECT * FROM (
    WITH lines AS (
      SELECT path, unnest(string_split(report, chr(10))) AS raw, unnest(range(len(string_split(report, chr(10))))) AS pos
      FROM series_reports
    ), s AS (
      SELECT path, pos, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS line FROM lines
    ), h AS (
      SELECT path, pos, line, regexp_matches(line, '^Series #(\d+) :') AS is_header,
             CASE WHEN regexp_matches(line, '^Series #(\d+) :') THEN TRY_CAST(regexp_extract(line, '^Series #(\d+) :', 1) AS INTEGER) END AS hdr_series,
             CASE WHEN regexp_matches(line, '^Series #(\d+) :') THEN pos END AS hdr_pos
      FROM s
    ), b AS (
      SELECT *, last_value(hdr_series IGNORE NULLS) OVER w AS series, last_value(hdr_pos IGNORE NULLS) OVER w AS block
      FROM h WINDOW w AS (PARTITION BY path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ), chosen AS (
      SELECT path, max(block) AS block FROM b WHERE series = 2 GROUP BY path
    ), kv AS (
      SELECT b.path, b.pos,
             regexp_replace(substr(b.line, 1, instr(b.line, ' = ') - 1), '^\s+|\s+$', '', 'g') AS key,
             regexp_replace(substr(b.line, instr(b.line, ' = ') + 3), '^\s+|\s+$', '', 'g') AS value
      FROM b JOIN chosen c ON c.path = b.path AND c.block = b.block
      WHERE NOT b.is_header AND b.line <> '' AND b.line <> '-----' AND instr(b.line, ' = ') > 0
    ), last AS (
      SELECT path, key, arg_max(value, pos) AS value FROM kv WHERE key <> '' AND value <> '' GROUP BY path, key
    )
    SELECT path, key, value,
           CASE WHEN lower(value) IN ('true', 'false') THEN 'boolean' WHEN regexp_full_match(value, '-?\d+') THEN 'long'
                WHEN regexp_full_match(value, '-?\d+\.\d+') THEN 'double' ELSE 'string' END AS value_type,
           CASE WHEN lower(value) IN ('true', 'false') THEN lower(value) = 'true' END AS bool_value,
           CASE WHEN regexp_full_match(value, '-?\d+') THEN TRY_CAST(value AS BIGINT) END AS long_value,
           CASE WHEN regexp_full_match(value, '-?\d+\.\d+') AND NOT regexp_full_match(value, '-?\d+') THEN TRY_CAST(value AS DOUBLE) END AS double_value
    FROM last
  )
), lv AS (
  SELECT regexp_replace(string_split(path, '/')[-1], '\.vsi$', '') AS image_id,
         first(long_value ORDER BY path) AS num_levels
  FROM props WHERE key = 'Resolutions' GROUP BY regexp_replace(string_split(path, '/')[-1], '\.vsi$', '')
), n AS (
  SELECT h.image_id, coalesce(l.num_levels, 1) AS n FROM slide_headers h LEFT JOIN lv l ON l.image_id = h.image_id
)
SELECT image_id, '0.4' AS version, ['t', 'c', 'z', 'y', 'x'] AS axes,
       ['time', 'channel', 'space', 'space', 'space'] AS axis_types,
       list_transform(range(n), lambda k: CAST(k AS VARCHAR)) AS paths,
       list_transform(range(n), lambda k: [1.0, 1.0, 1.0, pow(2, k), pow(2, k)]) AS scales
FROM n

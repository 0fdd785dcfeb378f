-- The last loaded reading of each station, day and element (DuckDB).
WITH lines AS (
  SELECT 0 AS trust, line_id, loaded_at, line FROM year_file_lines
  UNION ALL SELECT 1, line_id, loaded_at, line FROM station_file_lines
), split AS (
  SELECT *, string_split(regexp_replace(ltrim(line, chr(65279)), '\r$', ''), ',') AS f FROM lines
), typed AS (
  SELECT trust, line_id, loaded_at, f[1] AS station, TRY_CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS date, f[3] AS element,
    TRY_CAST(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS value,
    coalesce(f[6], '') AS q_flag
  FROM split
  WHERE regexp_full_match(f[1], '[A-Z0-9]{11}') AND regexp_full_match(f[2], '[0-9]{8}') AND regexp_full_match(f[3], '[A-Z0-9]{4}')
)
SELECT station, date, element, value, q_flag FROM typed
WHERE date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, date, element ORDER BY loaded_at DESC, trust DESC, line_id DESC) = 1

-- Heat waves of at least three days at 30 °C, and when each could first be known (DuckDB).
WITH split AS (
  SELECT loaded_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM station_file_lines
), hot AS (
  SELECT f[1] AS station, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS day, min(loaded_at) AS known,
    max(TRY_CAST(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) / 10 AS temp
  FROM split
  WHERE f[3] = 'TMAX' AND f[6] = '' AND regexp_full_match(f[2], '[0-9]{8}') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    AND TRY_CAST(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) >= 300
  GROUP BY ALL
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run FROM hot
), three AS (
  SELECT *, max(known) OVER last_three AS all_known, count(*) OVER last_three AS n
  FROM runs WINDOW last_three AS (PARTITION BY station, run ORDER BY day ROWS 2 PRECEDING)
)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(temp) AS peak_temp,
  min(all_known) FILTER (n = 3) AS alerted_at
FROM three GROUP BY station, run HAVING count(*) >= 3

-- Climate normals of 1991 to 2020 per station and calendar month (DuckDB).
WITH split AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM station_file_lines
), kept AS (
  SELECT f[1] AS station, f[3] AS element, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS day,
    TRY_CAST(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) / 10 AS value
  FROM split WHERE f[3] IN ('TMAX', 'TMIN', 'PRCP') AND f[6] = '' AND regexp_full_match(f[2], '[0-9]{8}')
)
SELECT station, CAST(month(day) AS INTEGER) AS month, count(DISTINCT year(day)) AS n_years,
  avg(value) FILTER (element = 'TMAX') AS tmax, avg(value) FILTER (element = 'TMIN') AS tmin,
  avg(value) FILTER (element = 'PRCP') AS prcp
FROM kept WHERE year(day) BETWEEN 1991 AND 2020 AND value IS NOT NULL GROUP BY ALL

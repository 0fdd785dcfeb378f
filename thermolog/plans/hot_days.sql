-- Days above the seasonal limit of their station, per year (DuckDB).
WITH split AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM station_file_lines
), kept AS (
  SELECT f[1] AS station, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS day,
    TRY_CAST(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) / 10 AS temp
  FROM split WHERE f[3] = 'TMAX' AND f[6] = '' AND regexp_full_match(f[2], '[0-9]{8}')
), highs AS (
  SELECT station, day, max(temp) AS temp,
    dayofyear(make_date(2001, month(day), CASE WHEN month(day) = 2 THEN least(day(day), 28) ELSE day(day) END)) AS calendar_day
  FROM kept WHERE day IS NOT NULL AND temp IS NOT NULL GROUP BY station, day
), limits AS (
  SELECT station, (calendar_day + shift + 364) % 365 + 1 AS calendar_day, quantile_disc(temp, 0.9) AS high
  FROM highs, (SELECT unnest([-2, -1, 0, 1, 2]) AS shift) WHERE year(day) BETWEEN 1961 AND 1990 GROUP BY ALL
)
SELECT station, CAST(year(day) AS INTEGER) AS year, count(*) AS n_days, count(*) FILTER (temp > high) AS hot_days
FROM highs JOIN limits USING (station, calendar_day) GROUP BY ALL

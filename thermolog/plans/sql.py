"""Reference SQL for the plans, written for DuckDB over the landed tables
(registered as views ``year_file_lines``, ``station_file_lines`` and
``series_files``).

Each constant states, independently of the DataFrame code, what the plan of
the same name returns; the tests run both and compare.  Lists are 1-based in
DuckDB, so ``f[6]`` is the quality flag.
"""

from __future__ import annotations

_YEAR_FOLDER = "runs/2026-01-01/tmax_from_year_files/"
_STATION_FOLDER = "runs/2026-01-01/tmax_from_station_files/"
_MISSING_FOLDER = "runs/2025-05-01/tmax_from_station_files/"
_DEFAULT_YEARS = "(1950, 1975, 1990, 2000, 2020)"

_YEAR = r"TRY_CAST(regexp_extract(substring(f[2], 1, 4), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)"
_VALUE = (r"TRY_CAST(regexp_extract(f[4], "
          r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)")
_LENIENT = "(f[6] IS NULL OR f[6] = '')"
_STRICT = "(f[6] IS NOT NULL AND f[6] = '')"


def _fields(table: str) -> str:
    return (f"SELECT line_id, loaded_at, "
            f"string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM {table}")


def _judged(table: str, quality: str, element_ok: str = "f[3] = 'TMAX'") -> str:
    return f"""
SELECT line_id, loaded_at, f, len(f) AS n_fields, {_YEAR} AS year, f[3] AS element,
       {_VALUE} AS value,
       CASE WHEN {_YEAR} IS NULL THEN 'year'
            WHEN f[3] IS NULL OR NOT ({element_ok}) THEN 'element'
            WHEN f[4] IS NULL OR f[4] = '' THEN 'empty_value'
            WHEN NOT {quality} THEN 'quality'
            WHEN {_VALUE} IS NULL THEN 'value' END AS reason
FROM ({_fields(table)})"""


def _kept(table: str, quality: str) -> str:
    return f"SELECT * FROM ({_judged(table, quality)}) WHERE reason IS NULL"


def _yearly(table: str, quality: str) -> str:
    return (f"SELECT year, count(*) AS n_readings, avg(value) / 10 AS avg_temp "
            f"FROM ({_kept(table, quality)}) GROUP BY year")


PARSED_YEAR_LINES = f"""
SELECT line_id, f[1] AS station_id, f[2] AS date_str, f[3] AS element,
       f[4] AS data_value, f[6] AS q_flag
FROM ({_fields('year_file_lines')})"""

SPLIT_STATION_LINES = f"SELECT line_id, f AS fields FROM ({_fields('station_file_lines')})"

YEAR_OF_YEAR_LINES = f"SELECT line_id, {_YEAR} AS year FROM ({_fields('year_file_lines')})"

CELSIUS_OF_YEAR_LINES = (f"SELECT line_id, {_VALUE} / 10 AS temp_celsius "
                         f"FROM ({_fields('year_file_lines')})")

TMAX_YEAR_LINES = f"SELECT line_id FROM ({_fields('year_file_lines')}) WHERE f[3] = 'TMAX'"

PRESENT_YEAR_LINES = (f"SELECT line_id, f[4] AS data_value FROM ({_fields('year_file_lines')}) "
                      f"WHERE f[4] IS NOT NULL AND f[4] <> ''")

LENIENT_QUALITY_YEAR_LINES = (f"SELECT line_id FROM ({_fields('year_file_lines')}) "
                              f"WHERE {_LENIENT}")

STRICT_QUALITY_STATION_LINES = (f"SELECT line_id FROM ({_fields('station_file_lines')}) "
                                f"WHERE {_STRICT}")

WELL_FORMED_YEAR_LINES = f"""
SELECT line_id, year, value / 10 AS temp_celsius
FROM (SELECT line_id, {_YEAR} AS year, {_VALUE} AS value FROM ({_fields('year_file_lines')}))
WHERE year IS NOT NULL AND value IS NOT NULL"""

CLEAN_YEAR_READINGS = (f"SELECT line_id, year, value / 10 AS temp_celsius "
                       f"FROM ({_kept('year_file_lines', _LENIENT)})")

CLEAN_STATION_READINGS = (f"SELECT line_id, year, value / 10 AS temp_celsius "
                          f"FROM ({_kept('station_file_lines', _STRICT)})")

YEARLY_MEAN_OF_YEAR_LINES = _yearly("year_file_lines", _LENIENT)

STATION_YEARLY_MEAN = _yearly("station_file_lines", _STRICT)

SERIES_OF_STATION_LINES = (f"SELECT year, avg_temp FROM ({STATION_YEARLY_MEAN}) "
                           f"ORDER BY year")

YEAR_SERIES = f"SELECT year, avg_temp FROM ({YEARLY_MEAN_OF_YEAR_LINES}) ORDER BY year"

SINGLE_STATION_SERIES = f"""
SELECT year, avg(value) / 10 AS avg_temp
FROM ({_judged("(SELECT * FROM station_file_lines WHERE file_name = 'XQW00072519.csv')",
               _STRICT)})
WHERE reason IS NULL GROUP BY year"""

YEARLY_MEAN_BY_ELEMENT = f"""
SELECT year, element, count(*) AS n_readings, avg(value) / 10 AS avg_value
FROM ({_judged('year_file_lines', _LENIENT, element_ok='f[3] IS NOT NULL')})
WHERE reason IS NULL GROUP BY year, element"""

_SIDES = f"""
SELECT coalesce(y.year, s.year) AS year,
       coalesce(y.n, 0) AS n_from_years, coalesce(s.n, 0) AS n_from_stations,
       y.m AS avg_temp_from_years, s.m AS avg_temp_from_stations
FROM (SELECT year, count(*) AS n, avg(value) / 10 AS m
      FROM ({_kept('year_file_lines', _LENIENT)}) GROUP BY year) y
FULL OUTER JOIN
     (SELECT year, count(*) AS n, avg(value) / 10 AS m
      FROM ({_kept('station_file_lines', _STRICT)}) GROUP BY year) s
ON y.year = s.year"""

YEARLY_READING_COUNTS = f"SELECT year, n_from_years, n_from_stations FROM ({_SIDES})"

RULE_EFFECT_BY_YEAR = f"""
SELECT l.year, l.n AS n_lenient, l.m AS avg_lenient,
       coalesce(s.n, 0) AS n_strict, s.m AS avg_strict
FROM (SELECT year, count(*) AS n, avg(value) / 10 AS m
      FROM ({_kept('station_file_lines', _LENIENT)}) GROUP BY year) l
LEFT JOIN (SELECT year, count(*) AS n, avg(value) / 10 AS m
           FROM ({_kept('station_file_lines', _STRICT)}) GROUP BY year) s
ON l.year = s.year"""

RAW_LAYOUT_COMPARISON = f"""
SELECT year, avg_temp_from_stations, avg_temp_from_years,
       coalesce(abs(avg_temp_from_stations - avg_temp_from_years) <= 0.05::DOUBLE, false)
         AS is_match
FROM ({_SIDES}) WHERE n_from_years > 0 AND n_from_stations > 0"""

RAW_LAYOUT_VERDICT = f"""
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE is_match)::BIGINT AS matched,
       100.0::DOUBLE * count(*) FILTER (WHERE is_match) / count(*) AS match_pct,
       coalesce(100.0::DOUBLE * count(*) FILTER (WHERE is_match) / count(*) >= 90, false)
         AS passed
FROM ({RAW_LAYOUT_COMPARISON})"""

_REJECTED = f"""
SELECT 'year_file_lines' AS source, line_id, reason, n_fields
FROM ({_judged('year_file_lines', _LENIENT)})
UNION ALL
SELECT 'station_file_lines' AS source, line_id, reason, n_fields
FROM ({_judged('station_file_lines', _STRICT)})"""

REJECTED_LINES = f"SELECT source, line_id, reason FROM ({_REJECTED}) WHERE reason IS NOT NULL"

REJECTION_SUMMARY = (f"SELECT source, reason, count(*) AS n_lines FROM ({_REJECTED}) "
                     f"WHERE reason IS NOT NULL GROUP BY source, reason")

RULE_DIFFERENCE_LINES = f"""
SELECT 'year_file_lines' AS source, line_id, n_fields::INTEGER AS n_fields
FROM ({_kept('year_file_lines', _LENIENT)}) WHERE f[6] IS NULL
UNION ALL
SELECT 'station_file_lines' AS source, line_id, n_fields::INTEGER AS n_fields
FROM ({_kept('station_file_lines', _LENIENT)}) WHERE f[6] IS NULL"""

# --- stored series -------------------------------------------------------------

_SERIES_ROWS = """
SELECT folder,
       TRY_CAST(trim(split_part(line, ',', 1)) AS INTEGER) AS year,
       CASE WHEN strpos(line, ',') > 0
            THEN TRY_CAST(trim(substr(line, strpos(line, ',') + 1)) AS DOUBLE) END AS avg_temp
FROM series_files
WHERE file_name LIKE 'part-%.csv' AND line IS NOT NULL AND line <> 'year,avg_temp'"""


def _folder(folder: str) -> str:
    return f"SELECT year, avg_temp FROM ({_SERIES_ROWS}) WHERE folder = '{folder}'"


YEARS_FOLDER_SERIES = _folder(_YEAR_FOLDER) + " ORDER BY year"
STATIONS_FOLDER_SERIES = _folder(_STATION_FOLDER) + " ORDER BY year"

YEARS_OF_SERIES = f"SELECT * FROM ({_folder(_YEAR_FOLDER)}) WHERE year IN {_DEFAULT_YEARS}"

TAGGED_SERIES = (f"SELECT year, avg_temp, '{_STATION_FOLDER}' AS origin "
                 f"FROM ({_folder(_STATION_FOLDER)})")

REPORT_ROWS = (f"SELECT year, '{_YEAR_FOLDER}' AS origin, avg_temp AS result "
               f"FROM ({_folder(_YEAR_FOLDER)})")


def _stacked(folders: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT year, '{f}' AS origin, avg_temp AS result FROM ({_folder(f)})"
        for f in folders)


UNION_SOURCES = _stacked([_YEAR_FOLDER, _STATION_FOLDER, _MISSING_FOLDER])

SPOT_CHECK_ROWS = (f"SELECT * FROM ({_stacked([_YEAR_FOLDER, _STATION_FOLDER])}) "
                   f"WHERE year IN {_DEFAULT_YEARS} ORDER BY year, origin")

_MONTHS = [f"runs/{y}-{m:02d}-01/" for y, m in
           [(2025, m) for m in range(2, 13)] + [(2026, 1)]]
_LOAD_FOLDERS = ", ".join(f"({2 * i}, '{r}tmax_from_year_files/'), "
                          f"({2 * i + 1}, '{r}tmax_from_station_files/')"
                          for i, r in enumerate(_MONTHS))

LOAD_SOURCES = f"""
SELECT l.folder, c.n IS NOT NULL AS found, c.n::BIGINT AS n_rows
FROM (VALUES {_LOAD_FOLDERS}) l(pos, folder)
LEFT JOIN (SELECT folder,
                  count(*) FILTER (WHERE line IS NOT NULL AND line <> 'year,avg_temp') AS n
           FROM series_files WHERE file_name LIKE 'part-%.csv' GROUP BY folder) c
ON l.folder = c.folder"""

JOINED_SERIES = f"""
SELECT s.year, s.avg_temp AS avg_temp_from_stations, y.avg_temp AS avg_temp_from_years
FROM ({_folder(_STATION_FOLDER)}) s JOIN ({_folder(_YEAR_FOLDER)}) y ON s.year = y.year"""

SERIES_ABS_DIFF = (f"SELECT year, abs(avg_temp_from_stations - avg_temp_from_years) AS abs_diff "
                   f"FROM ({JOINED_SERIES})")

FLAGGED_SERIES = f"""
SELECT *, coalesce(abs(avg_temp_from_stations - avg_temp_from_years) <= 0.05::DOUBLE
                   AND NOT isnan(avg_temp_from_stations) AND NOT isnan(avg_temp_from_years),
                   false) AS is_match
FROM ({JOINED_SERIES})"""

SERIES_AGREEMENT = f"""
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE is_match)::BIGINT AS matched,
       CASE WHEN count(*) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_match) / count(*) END AS match_pct
FROM ({FLAGGED_SERIES})"""

_SERIES_VERDICT = (f"SELECT *, coalesce(match_pct >= 90, false) AS passed "
                   f"FROM ({SERIES_AGREEMENT})")

SERIES_VERDICT = f"SELECT match_pct, passed FROM ({_SERIES_VERDICT})"

RECONCILE_SERIES = f"SELECT total, matched, match_pct, passed FROM ({_SERIES_VERDICT})"

SERIES_VERDICT_MESSAGE = f"""
SELECT passed, format('{{:.2f}}', match_pct) AS pct_text,
       CASE WHEN passed
            THEN 'PASSED: ' || format('{{:.2f}}', match_pct) || '% of ' || total
                 || ' common years agree (threshold 90.00%).'
            ELSE 'FAILED: ' || coalesce(format('{{:.2f}}', match_pct), 'n/a') || '% of ' || total
                 || ' common years agree, below the required 90.00%.' END AS message
FROM ({_SERIES_VERDICT})"""

MISMATCHED_YEARS = f"""
SELECT year, avg_temp_from_stations, avg_temp_from_years,
       abs(avg_temp_from_stations - avg_temp_from_years) AS abs_diff
FROM ({FLAGGED_SERIES}) WHERE NOT is_match"""

ONE_SIDED_YEARS = f"""
SELECT year, 'stations' AS side, avg_temp FROM ({_folder(_STATION_FOLDER)})
WHERE year NOT IN (SELECT year FROM ({_folder(_YEAR_FOLDER)}) WHERE year IS NOT NULL)
UNION ALL
SELECT year, 'years' AS side, avg_temp FROM ({_folder(_YEAR_FOLDER)})
WHERE year NOT IN (SELECT year FROM ({_folder(_STATION_FOLDER)}) WHERE year IS NOT NULL)"""

OVERLAP = f"SELECT count(*)::BIGINT AS n_pairs FROM ({JOINED_SERIES})"

_RUN = r"regexp_extract(folder, '^(runs/[0-9]{4}-[0-9]{2}-[0-9]{2}/)', 1)"

RUN_HISTORY = f"""
WITH rows AS (SELECT {_RUN} AS run, folder, year, avg_temp FROM ({_SERIES_ROWS})),
runs AS (SELECT DISTINCT {_RUN} AS run FROM series_files WHERE {_RUN} <> ''),
pairs AS (
  SELECT s.run,
         coalesce(abs(s.avg_temp - y.avg_temp) <= 0.05::DOUBLE
                  AND NOT isnan(s.avg_temp) AND NOT isnan(y.avg_temp), false) AS is_match
  FROM rows s JOIN rows y ON s.run = y.run AND s.year = y.year
  WHERE s.folder = s.run || 'tmax_from_station_files/'
    AND y.folder = y.run || 'tmax_from_year_files/'),
agg AS (SELECT run, count(*) AS total, count(*) FILTER (WHERE is_match) AS matched
        FROM pairs GROUP BY run)
SELECT runs.run, coalesce(total, 0)::BIGINT AS total, coalesce(matched, 0)::BIGINT AS matched,
       CASE WHEN total > 0 THEN 100.0::DOUBLE * matched / total END AS match_pct,
       coalesce(100.0::DOUBLE * matched / total >= 90, false) AS passed
FROM runs LEFT JOIN agg ON runs.run = agg.run"""

RUN_PERCENTAGES = f"SELECT run, match_pct FROM ({RUN_HISTORY})"

LOAD_COUNTS = f"""
SELECT 'from_stations' AS table_name, count(*)::BIGINT AS n_rows FROM ({_folder(_STATION_FOLDER)})
UNION ALL
SELECT 'from_years' AS table_name, count(*)::BIGINT AS n_rows FROM ({_folder(_YEAR_FOLDER)})"""

SERVING_STATIONS_ROWS = (f"SELECT year, avg_temp::FLOAT AS avg_temp "
                         f"FROM ({_folder(_STATION_FOLDER)})")

RECONCILE_AND_PUBLISH = f"""
SELECT v.total, v.matched, v.match_pct, v.passed, m.message
FROM ({_SERIES_VERDICT}) v, ({SERIES_VERDICT_MESSAGE}) m"""

# --- audits ----------------------------------------------------------------------

_KEPT_READINGS = f"""
SELECT 'year_file_lines' AS source, f[1] AS station_id, f[2] AS date_str, year, value,
       loaded_at
FROM ({_kept('year_file_lines', _LENIENT)})
UNION ALL
SELECT 'station_file_lines' AS source, f[1] AS station_id, f[2] AS date_str, year, value,
       loaded_at
FROM ({_kept('station_file_lines', _STRICT)})"""

CONFLICTING_READINGS = f"""
SELECT source, station_id, date_str, count(*) AS n_readings,
       min(value) / 10 AS min_temp, max(value) / 10 AS max_temp
FROM ({_KEPT_READINGS})
GROUP BY source, station_id, date_str
HAVING max(value) > min(value)"""

STATION_COVERAGE_BY_YEAR = f"""
SELECT year,
       count(DISTINCT station_id) FILTER (WHERE source = 'year_file_lines')
         AS n_stations_from_years,
       count(DISTINCT station_id) FILTER (WHERE source = 'station_file_lines')
         AS n_stations_from_stations
FROM ({_KEPT_READINGS}) GROUP BY year"""

LATE_LINES_BY_YEAR = f"""
SELECT source, year, count(*) AS n_lines, count(delay_days) AS n_dated,
       count(*) FILTER (WHERE delay_days > 30) AS n_late,
       max(delay_days)::INTEGER AS max_delay_days
FROM (SELECT source, year,
             date_diff('day', try_strptime(substr(date_str, 1, 8), '%Y%m%d')::DATE,
                       loaded_at::DATE) AS delay_days
      FROM ({_KEPT_READINGS}))
GROUP BY source, year"""

STATION_SHARE_BY_YEAR = f"""
WITH per_station AS (
  SELECT source, year, station_id, count(*) AS n FROM ({_KEPT_READINGS})
  GROUP BY source, year, station_id),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY source, year) AS n_readings,
         count(*) OVER (PARTITION BY source, year) AS n_stations,
         row_number() OVER (PARTITION BY source, year ORDER BY n DESC, station_id) AS rk
  FROM per_station)
SELECT source, year, n_readings::BIGINT AS n_readings, n_stations::BIGINT AS n_stations,
       station_id AS top_station, n AS top_readings, n / n_readings AS top_share
FROM ranked WHERE rk = 1"""

SERIES_REVISIONS = f"""
WITH rows AS (SELECT {_RUN} AS run, folder, year, avg_temp FROM ({_SERIES_ROWS})),
sided AS (
  SELECT CASE WHEN folder = run || 'tmax_from_station_files/' THEN 'stations'
              WHEN folder = run || 'tmax_from_year_files/' THEN 'years' END AS side,
         run, year, avg_temp
  FROM rows)
SELECT side, year, count(DISTINCT run) AS n_runs, min(avg_temp) AS min_avg,
       max(avg_temp) AS max_avg, max(avg_temp) - min(avg_temp) AS spread,
       min(run) AS first_run, max(run) AS last_run
FROM sided WHERE side IS NOT NULL GROUP BY side, year"""

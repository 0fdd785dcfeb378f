-- Records of lines that hold several, with whether the yearly means would count them (DuckDB).
WITH lines AS (
  SELECT 'year_file_lines' AS source, line_id, line FROM year_file_lines
  UNION ALL SELECT 'station_file_lines', line_id, line FROM station_file_lines
), cut AS (
  SELECT source, line_id, string_split(regexp_replace(regexp_replace(line, '\r$', ''),
    '([A-Z0-9]{11},[0-9]{8},)', chr(1) || '\1', 'g'), chr(1))[2:] AS records FROM lines
), numbered AS (
  SELECT source, line_id, unnest(range(1, len(records) + 1)) AS record_no, unnest(records) AS record
  FROM cut WHERE len(records) > 1
), split AS (SELECT *, string_split(record, ',') AS f FROM numbered)
SELECT source, line_id, CAST(record_no AS INTEGER) AS record_no, record,
  coalesce(f[3] = 'TMAX' AND regexp_full_match(f[4], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND (f[6] = '' OR (f[6] IS NULL AND source = 'year_file_lines')), false) AS usable
FROM split

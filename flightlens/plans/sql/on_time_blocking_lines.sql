WITH s AS (SELECT line_id, source_file, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM flight_lines),
g AS (
  SELECT * FROM s WHERE len(p) >= 16
    AND p[1] NOT IN ('NA', 'Year') AND p[9] NOT IN ('NA', 'UniqueCarrier')
    AND p[15] NOT IN ('NA', 'ArrDelay') AND p[16] NOT IN ('NA', 'DepDelay')
),
v AS (
  SELECT line_id, source_file, 'ArrDelay' AS field, p[15] AS value FROM g
  UNION ALL SELECT line_id, source_file, 'DepDelay', p[16] FROM g
)
SELECT * FROM v WHERE NOT (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)

WITH p AS (
  SELECT 'DepTime' AS field, DepTime AS value FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
  UNION ALL SELECT 'CRSDepTime' AS field, CRSDepTime AS value FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
  UNION ALL SELECT 'ArrTime' AS field, ArrTime AS value FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
  UNION ALL SELECT 'CRSArrTime' AS field, CRSArrTime AS value FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
)
SELECT field, value, COUNT(*)::BIGINT AS rows FROM p
WHERE value IS NULL OR NOT (value = 'NA' OR (regexp_full_match(value, '[0-9]+')
  AND TRY_CAST(value AS INTEGER) IS NOT NULL AND TRY_CAST(value AS INTEGER) <= 2400 AND TRY_CAST(value AS INTEGER) % 100 < 60))
GROUP BY field, value

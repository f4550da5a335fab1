WITH p AS (
  SELECT 'TaxiIn' AS field, TaxiIn AS value FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
  UNION ALL SELECT 'TaxiOut', TaxiOut FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
)
SELECT field, value, COUNT(*)::BIGINT AS rows FROM p
WHERE value IS NOT NULL AND value <> 'NA' AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY field, value

SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, UniqueCarrier AS carrier, COUNT(*)::BIGINT AS flights,
  COUNT(*) FILTER (WHERE Cancelled = '1')::BIGINT AS cancelled,
  (COUNT(*) FILTER (WHERE Cancelled = '1'))::DOUBLE / COUNT(*) AS cancel_rate
FROM flight_records
WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND UniqueCarrier <> 'NA' AND Cancelled IN ('0', '1')
GROUP BY 1, 2

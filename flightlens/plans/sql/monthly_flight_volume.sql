SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS month, COUNT(*)::BIGINT AS flights,
  COUNT(*) FILTER (WHERE Cancelled = '1')::BIGINT AS cancelled, COUNT(*) FILTER (WHERE Diverted = '1')::BIGINT AS diverted
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) IS NOT NULL
GROUP BY 1, 2

SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, TailNum AS tail_num, COUNT(*)::BIGINT AS flights,
  COALESCE(SUM(CASE WHEN regexp_full_match(AirTime, '[+-]?[0-9]+') THEN CAST(AirTime AS BIGINT) END), 0)::BIGINT AS air_minutes,
  COUNT(*) FILTER (WHERE regexp_full_match(AirTime, '[+-]?[0-9]+'))::BIGINT AS air_rows
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND Cancelled IS DISTINCT FROM '1' AND TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW', '')
GROUP BY 1, 2

SELECT UniqueCarrier AS carrier, CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, COUNT(*)::BIGINT AS flights,
  AVG(CAST(CRSElapsedTime AS BIGINT) - CAST(ActualElapsedTime AS BIGINT)) AS mean_padding
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND regexp_full_match(ActualElapsedTime, '[+-]?[0-9]+') AND regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+')
GROUP BY 1, 2

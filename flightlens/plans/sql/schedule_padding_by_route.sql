SELECT Origin AS origin, Dest AS dest, COUNT(*)::BIGINT AS flights,
  AVG(CAST(CRSElapsedTime AS BIGINT) - CAST(ActualElapsedTime AS BIGINT)) AS mean_padding
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(ActualElapsedTime, '[+-]?[0-9]+') AND regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+')
GROUP BY 1, 2

SELECT UniqueCarrier AS carrier, COUNT(*)::BIGINT AS flights,
  quantile_cont(CAST(ArrDelay AS BIGINT), 0.5)::DOUBLE AS median_arr_delay,
  CAST(percentile_disc(0.9) WITHIN GROUP (ORDER BY CAST(ArrDelay AS BIGINT)) AS INTEGER) AS p90_arr_delay
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND UniqueCarrier <> 'NA' AND regexp_full_match(ArrDelay, '[+-]?[0-9]+')
GROUP BY UniqueCarrier

SELECT UniqueCarrier, CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END AS on_time
FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier' AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay' AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay'

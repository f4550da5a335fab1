WITH base AS (
  SELECT *, CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END AS ot
  FROM flight_records
  WHERE Year <> 'NA' AND Year <> 'Year'
    AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier'
    AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay'
    AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay'
    AND (CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+') THEN TRY_CAST(ArrDelay AS INTEGER) END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END) IS NOT NULL
)
SELECT Origin AS origin, CAST(floor((CASE WHEN regexp_full_match(CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSDepTime AS INTEGER) END) / 100) AS INTEGER) AS hour,
  COUNT(*)::BIGINT AS flights, SUM(ot)::BIGINT AS on_time_flights, SUM(ot)::DOUBLE / COUNT(*) AS on_time_rate
FROM base WHERE (CASE WHEN regexp_full_match(CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSDepTime AS INTEGER) END) IS NOT NULL
GROUP BY 1, 2

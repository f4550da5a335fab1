WITH base AS (
  SELECT *,
    CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS yr,
    UniqueCarrier AS carrier,
    CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END AS ot
  FROM flight_records
  WHERE Year <> 'NA' AND Year <> 'Year'
    AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier'
    AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay'
    AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay'
    AND (CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+') THEN TRY_CAST(ArrDelay AS INTEGER) END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END) IS NOT NULL
),
rates AS (SELECT carrier, SUM(ot)::DOUBLE / COUNT(*) AS on_time_rate FROM base GROUP BY carrier)
SELECT row_number() OVER (ORDER BY on_time_rate DESC, carrier)::BIGINT AS pos, carrier, on_time_rate
FROM rates

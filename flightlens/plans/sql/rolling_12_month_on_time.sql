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
m AS (
  SELECT yr, CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS mo, carrier, COUNT(*) AS f, SUM(ot) AS o
  FROM base WHERE yr IS NOT NULL AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
)
SELECT a.yr AS year, a.mo AS month, a.carrier, SUM(b.f)::BIGINT AS flights_12m, SUM(b.o)::DOUBLE / SUM(b.f) AS on_time_rate_12m
FROM m a JOIN m b ON b.carrier = a.carrier
  AND (b.yr * 12 + b.mo) BETWEEN (a.yr * 12 + a.mo) - 11 AND (a.yr * 12 + a.mo)
GROUP BY a.yr, a.mo, a.carrier

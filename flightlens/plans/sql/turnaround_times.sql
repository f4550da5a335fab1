WITH legs AS (
  SELECT *, CAST(CRSDepTime AS BIGINT) AS dep, CAST(FlightNum AS BIGINT) AS num
  FROM flight_records
  WHERE Year IS DISTINCT FROM 'Year' AND Cancelled IS DISTINCT FROM '1' AND regexp_full_match(CRSDepTime, '[+-]?[0-9]+') AND regexp_full_match(FlightNum, '[+-]?[0-9]+') AND TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW', '') AND regexp_full_match(CRSArrTime, '[+-]?[0-9]+')
),
s AS (
  SELECT TailNum, Year, Month, DayofMonth, Origin, Dest, CRSArrTime,
    row_number() OVER w AS leg, lead(Origin) OVER w AS next_origin, lead(CRSDepTime) OVER w AS next_dep
  FROM legs
  WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY dep, num, Origin, Dest, CRSArrTime, UniqueCarrier, loaded_at)
)
SELECT TailNum AS tail_num, Year AS year, Month AS month, DayofMonth AS day, CAST(leg AS INTEGER) AS leg,
  Origin AS origin, Dest AS dest, next_origin,
  CAST((floor(CAST(next_dep AS BIGINT) / 100) * 60 + CAST(next_dep AS BIGINT) % 100) - (floor(CAST(CRSArrTime AS BIGINT) / 100) * 60 + CAST(CRSArrTime AS BIGINT) % 100) AS INTEGER) AS gap_minutes,
  Dest = next_origin AS connected
FROM s WHERE next_dep IS NOT NULL

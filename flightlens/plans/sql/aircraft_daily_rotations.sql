WITH legs AS (
  SELECT *, CAST(CRSDepTime AS BIGINT) AS dep, CAST(FlightNum AS BIGINT) AS num
  FROM flight_records
  WHERE Year IS DISTINCT FROM 'Year' AND Cancelled IS DISTINCT FROM '1' AND regexp_full_match(CRSDepTime, '[+-]?[0-9]+') AND regexp_full_match(FlightNum, '[+-]?[0-9]+') AND TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW', '')
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY dep, num, Origin, Dest) AS f,
            row_number() OVER (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY dep DESC, num DESC, Origin DESC, Dest DESC) AS l
  FROM legs
)
SELECT TailNum AS tail_num, Year AS year, Month AS month, DayofMonth AS day, COUNT(*)::BIGINT AS legs,
  MAX(CASE WHEN f = 1 THEN Origin END) AS first_origin, MAX(CASE WHEN l = 1 THEN Dest END) AS last_dest,
  COUNT(DISTINCT UniqueCarrier)::BIGINT AS carriers
FROM o GROUP BY 1, 2, 3, 4

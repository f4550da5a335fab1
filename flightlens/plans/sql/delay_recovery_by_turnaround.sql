WITH latest AS (
  SELECT * FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
  QUALIFY row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime ORDER BY loaded_at DESC NULLS LAST, DayOfWeek DESC NULLS LAST, DepTime DESC NULLS LAST, ArrTime DESC NULLS LAST, CRSArrTime DESC NULLS LAST, TailNum DESC NULLS LAST, ActualElapsedTime DESC NULLS LAST, CRSElapsedTime DESC NULLS LAST, AirTime DESC NULLS LAST, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST, Distance DESC NULLS LAST, TaxiIn DESC NULLS LAST, TaxiOut DESC NULLS LAST, Cancelled DESC NULLS LAST, CancellationCode DESC NULLS LAST, Diverted DESC NULLS LAST, CarrierDelay DESC NULLS LAST, WeatherDelay DESC NULLS LAST, NASDelay DESC NULLS LAST, SecurityDelay DESC NULLS LAST, LateAircraftDelay DESC NULLS LAST) = 1
),
legs AS (
  SELECT *, CAST(CRSDepTime AS BIGINT) AS dep, CAST(FlightNum AS BIGINT) AS num
  FROM latest
  WHERE Year IS DISTINCT FROM 'Year' AND Cancelled IS DISTINCT FROM '1' AND regexp_full_match(CRSDepTime, '[+-]?[0-9]+') AND regexp_full_match(FlightNum, '[+-]?[0-9]+') AND TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW', '') AND regexp_full_match(CRSArrTime, '[+-]?[0-9]+')
),
s AS (
  SELECT CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+') THEN TRY_CAST(ArrDelay AS INTEGER) END AS arr, lead(CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END) OVER w AS next_dep,
    lead((floor((CASE WHEN regexp_full_match(CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSDepTime AS INTEGER) END) / 100) * 60 + (CASE WHEN regexp_full_match(CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSDepTime AS INTEGER) END) % 100)) OVER w - (floor((CASE WHEN regexp_full_match(CRSArrTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSArrTime AS INTEGER) END) / 100) * 60 + (CASE WHEN regexp_full_match(CRSArrTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSArrTime AS INTEGER) END) % 100) AS gap
  FROM legs
  WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY dep, num, Origin NULLS FIRST, Dest NULLS FIRST, CRSArrTime NULLS FIRST, CRSDepTime NULLS FIRST, UniqueCarrier NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST)
),
a AS (
  SELECT CAST(floor(gap / 30) * 30 AS INTEGER) AS gap_band, COUNT(*)::BIGINT AS late_arrivals,
    COUNT(*) FILTER (WHERE next_dep <= 15)::BIGINT AS recovered
  FROM s WHERE arr > 15 AND next_dep IS NOT NULL AND gap IS NOT NULL
  GROUP BY 1
)
SELECT gap_band, late_arrivals, recovered, recovered::DOUBLE / late_arrivals AS recovery_rate FROM a

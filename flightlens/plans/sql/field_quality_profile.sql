WITH r AS (SELECT * FROM flight_records WHERE Year IS DISTINCT FROM 'Year'),
p AS (
  SELECT 'Year' AS field, Year AS value FROM r
  UNION ALL SELECT 'Month' AS field, Month AS value FROM r
  UNION ALL SELECT 'DayofMonth' AS field, DayofMonth AS value FROM r
  UNION ALL SELECT 'DayOfWeek' AS field, DayOfWeek AS value FROM r
  UNION ALL SELECT 'DepTime' AS field, DepTime AS value FROM r
  UNION ALL SELECT 'CRSDepTime' AS field, CRSDepTime AS value FROM r
  UNION ALL SELECT 'ArrTime' AS field, ArrTime AS value FROM r
  UNION ALL SELECT 'CRSArrTime' AS field, CRSArrTime AS value FROM r
  UNION ALL SELECT 'UniqueCarrier' AS field, UniqueCarrier AS value FROM r
  UNION ALL SELECT 'FlightNum' AS field, FlightNum AS value FROM r
  UNION ALL SELECT 'TailNum' AS field, TailNum AS value FROM r
  UNION ALL SELECT 'ActualElapsedTime' AS field, ActualElapsedTime AS value FROM r
  UNION ALL SELECT 'CRSElapsedTime' AS field, CRSElapsedTime AS value FROM r
  UNION ALL SELECT 'AirTime' AS field, AirTime AS value FROM r
  UNION ALL SELECT 'ArrDelay' AS field, ArrDelay AS value FROM r
  UNION ALL SELECT 'DepDelay' AS field, DepDelay AS value FROM r
  UNION ALL SELECT 'Origin' AS field, Origin AS value FROM r
  UNION ALL SELECT 'Dest' AS field, Dest AS value FROM r
  UNION ALL SELECT 'Distance' AS field, Distance AS value FROM r
  UNION ALL SELECT 'TaxiIn' AS field, TaxiIn AS value FROM r
  UNION ALL SELECT 'TaxiOut' AS field, TaxiOut AS value FROM r
  UNION ALL SELECT 'Cancelled' AS field, Cancelled AS value FROM r
  UNION ALL SELECT 'CancellationCode' AS field, CancellationCode AS value FROM r
  UNION ALL SELECT 'Diverted' AS field, Diverted AS value FROM r
  UNION ALL SELECT 'CarrierDelay' AS field, CarrierDelay AS value FROM r
  UNION ALL SELECT 'WeatherDelay' AS field, WeatherDelay AS value FROM r
  UNION ALL SELECT 'NASDelay' AS field, NASDelay AS value FROM r
  UNION ALL SELECT 'SecurityDelay' AS field, SecurityDelay AS value FROM r
  UNION ALL SELECT 'LateAircraftDelay' AS field, LateAircraftDelay AS value FROM r
)
SELECT field, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE value = 'NA')::BIGINT AS na,
  COUNT(*) FILTER (WHERE value = '')::BIGINT AS empty, COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
  COUNT(DISTINCT value)::BIGINT AS distinct_values
FROM p GROUP BY field

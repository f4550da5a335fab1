WITH o AS (
  SELECT Origin AS origin, Year AS year, Month AS month, DayofMonth AS day, UniqueCarrier AS carrier,
         FlightNum AS flight_num, TRY_CAST(TaxiOut AS DOUBLE) AS taxi_out
  FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
s AS (SELECT origin, AVG(taxi_out) AS origin_mean, stddev_pop(taxi_out) AS origin_sd FROM o GROUP BY origin)
SELECT o.*, s.origin_mean, s.origin_sd FROM o JOIN s USING (origin)
WHERE o.taxi_out > s.origin_mean + 3 * s.origin_sd

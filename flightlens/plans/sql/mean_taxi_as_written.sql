WITH obs AS (
  SELECT 'out' AS endpoint, COALESCE(Dest, 'NA') AS airport, TRY_CAST(Cancelled AS DOUBLE) AS taxi FROM flight_records WHERE Year <> 'NA' AND Cancelled <> 'NA' AND TaxiOut <> 'NA' AND Dest <> 'Origin' AND regexp_full_match(Cancelled, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL
  SELECT 'in', COALESCE(Distance, 'NA'), TRY_CAST(TaxiOut AS DOUBLE) FROM flight_records WHERE Year <> 'NA' AND Cancelled <> 'NA' AND TaxiOut <> 'NA' AND Dest <> 'Origin' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT airport, COUNT(*)::BIGINT AS observations, AVG(taxi) AS mean_taxi FROM obs GROUP BY airport

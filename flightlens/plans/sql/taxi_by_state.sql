WITH obs AS (
  SELECT 'out' AS endpoint, COALESCE(Origin, 'NA') AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS taxi FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL
  SELECT 'in', COALESCE(Dest, 'NA'), TRY_CAST(TaxiIn AS DOUBLE) FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiIn, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT a.state, COUNT(DISTINCT o.airport)::BIGINT AS airports, COUNT(*)::BIGINT AS observations, AVG(o.taxi) AS mean_taxi
FROM obs o JOIN airport_codes a ON a.iata = o.airport
GROUP BY a.state

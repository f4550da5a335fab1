WITH obs AS (
  SELECT 'out' AS endpoint, COALESCE(Origin, 'NA') AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS taxi FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiOut, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  UNION ALL
  SELECT 'in', COALESCE(Dest, 'NA'), TRY_CAST(TaxiIn AS DOUBLE) FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiIn, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
)
SELECT airport, COUNT(*)::BIGINT AS observations, AVG(taxi) AS mean_taxi FROM obs GROUP BY airport

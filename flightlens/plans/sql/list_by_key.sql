WITH obs AS (
  SELECT Origin AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS taxi FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL
  SELECT Dest, TRY_CAST(TaxiIn AS DOUBLE) FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiIn, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
m AS (SELECT airport, AVG(taxi) AS mean_taxi FROM obs GROUP BY airport)
SELECT row_number() OVER (ORDER BY airport)::BIGINT AS pos, airport AS key, mean_taxi AS value FROM m

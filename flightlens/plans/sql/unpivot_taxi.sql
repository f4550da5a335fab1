SELECT 'out' AS endpoint, COALESCE(Origin, 'NA') AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS taxi FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
UNION ALL
SELECT 'in', COALESCE(Dest, 'NA'), TRY_CAST(TaxiIn AS DOUBLE) FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiIn, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')

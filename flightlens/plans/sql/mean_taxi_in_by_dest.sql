SELECT Dest AS dest, COUNT(*)::BIGINT AS observations, AVG(TRY_CAST(TaxiIn AS DOUBLE)) AS mean_taxi_in
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiIn, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY Dest

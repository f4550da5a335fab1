SELECT Origin AS origin, COUNT(*)::BIGINT AS observations, AVG(TRY_CAST(TaxiOut AS DOUBLE)) AS mean_taxi_out
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY Origin

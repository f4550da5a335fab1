SELECT Origin, TRY_CAST(TaxiOut AS DOUBLE) AS TaxiOut FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')

SELECT DISTINCT CASE WHEN TaxiOut = 'NA' THEN NULL ELSE TaxiOut END AS value
FROM flight_records WHERE source_file = '1996.csv' AND TaxiOut IS DISTINCT FROM 'TaxiOut'

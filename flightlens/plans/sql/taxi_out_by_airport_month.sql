SELECT Origin AS origin, CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS month,
  COUNT(*)::BIGINT AS observations, AVG(TRY_CAST(TaxiOut AS DOUBLE)) AS mean_taxi_out
FROM flight_records
WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) IS NOT NULL
GROUP BY 1, 2, 3

SELECT source_file, COUNT(*)::BIGINT AS rows,
  COUNT(*) FILTER (WHERE Year = 'Year' OR UniqueCarrier = 'UniqueCarrier' OR ArrDelay = 'ArrDelay' OR DepDelay = 'DepDelay')::BIGINT AS header_rows
FROM flight_records GROUP BY source_file

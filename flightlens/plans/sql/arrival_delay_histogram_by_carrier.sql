SELECT UniqueCarrier AS carrier, CAST(floor(CAST(ArrDelay AS BIGINT) / 15) * 15 AS INTEGER) AS bucket, COUNT(*)::BIGINT AS rows
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND UniqueCarrier <> 'NA' AND regexp_full_match(ArrDelay, '[+-]?[0-9]+')
GROUP BY 1, 2

SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, UniqueCarrier AS carrier, COUNT(DISTINCT (Origin, Dest))::BIGINT AS routes, COUNT(*)::BIGINT AS flights
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND Cancelled IS DISTINCT FROM '1'
GROUP BY 1, 2

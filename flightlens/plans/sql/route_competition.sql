SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, Origin AS origin, Dest AS dest, COUNT(DISTINCT UniqueCarrier)::BIGINT AS carriers, COUNT(*)::BIGINT AS flights
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND Cancelled IS DISTINCT FROM '1' AND UniqueCarrier <> 'NA'
GROUP BY 1, 2, 3

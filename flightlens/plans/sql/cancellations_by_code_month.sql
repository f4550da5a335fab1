SELECT CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS month, CancellationCode AS code, COUNT(*)::BIGINT AS cancellations
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) IS NOT NULL GROUP BY 1, 2

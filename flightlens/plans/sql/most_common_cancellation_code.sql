WITH c AS (SELECT CancellationCode AS code, COUNT(*) AS n FROM flight_records WHERE Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') GROUP BY 1),
best AS (SELECT code, n FROM c ORDER BY n DESC, code LIMIT 1)
SELECT COALESCE((SELECT code FROM best), '') AS code, COALESCE((SELECT n FROM best), 0)::BIGINT AS cancellations

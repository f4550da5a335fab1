WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
c AS (SELECT CancellationCode AS code, COUNT(*) AS n FROM sel WHERE Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') GROUP BY 1),
best AS (SELECT code, n FROM c ORDER BY n DESC, code LIMIT 1)
SELECT 'top' AS section, 1::BIGINT AS pos, COALESCE((SELECT code FROM best), '') AS key,
       COALESCE((SELECT n FROM best), 0)::BIGINT AS value

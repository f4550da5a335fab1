SELECT 'schedule' AS report, section, pos, key, value FROM (WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
rates AS (
  SELECT UniqueCarrier AS key,
    SUM(CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS value
  FROM sel
  WHERE Year <> 'NA' AND Year <> 'Year' AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier'
    AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay' AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay'
  GROUP BY UniqueCarrier
),
r AS (SELECT *, row_number() OVER (ORDER BY value DESC, key) AS rn, COUNT(*) OVER () AS n FROM rates)
SELECT 'all' AS section, rn::BIGINT AS pos, key, value FROM r
UNION ALL SELECT 'top', rn::BIGINT, key, value FROM r WHERE rn <= 3
UNION ALL SELECT 'bottom', (rn - (n - least(n, 3)))::BIGINT, key, value FROM r WHERE rn > n - least(n, 3)
)
UNION ALL
SELECT 'taxitime', section, pos, key, value FROM (WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
obs AS (
  SELECT Origin AS airport, TRY_CAST(TaxiOut AS DOUBLE) AS taxi FROM sel WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiOut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL
  SELECT Dest, TRY_CAST(TaxiIn AS DOUBLE) FROM sel WHERE Year <> 'NA' AND Year <> 'Year' AND TaxiOut <> 'NA' AND TaxiIn <> 'NA' AND regexp_full_match(TaxiIn, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
m AS (SELECT airport AS key, AVG(taxi) AS value FROM obs GROUP BY airport),
r AS (SELECT *, row_number() OVER (ORDER BY value DESC, key) AS rn, row_number() OVER (ORDER BY key) AS ka, COUNT(*) OVER () AS n FROM m)
SELECT 'all' AS section, ka::BIGINT AS pos, key, value FROM r
UNION ALL SELECT 'top', rn::BIGINT, key, value FROM r WHERE rn <= 3
UNION ALL SELECT 'bottom', (rn - (n - least(n, 3)))::BIGINT, key, value FROM r WHERE rn > n - least(n, 3)
)
UNION ALL
SELECT 'cancellation', section, pos, key, value::DOUBLE FROM (WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
c AS (SELECT CancellationCode AS code, COUNT(*) AS n FROM sel WHERE Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') GROUP BY 1),
best AS (SELECT code, n FROM c ORDER BY n DESC, code LIMIT 1)
SELECT 'top' AS section, 1::BIGINT AS pos, COALESCE((SELECT code FROM best), '') AS key,
       COALESCE((SELECT n FROM best), 0)::BIGINT AS value
)

WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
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

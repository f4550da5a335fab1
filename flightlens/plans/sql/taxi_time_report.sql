WITH sel AS (SELECT * FROM flight_records WHERE source_file IN ('1987.csv', '1988.csv', '1989.csv', '1990.csv', '1991.csv')),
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

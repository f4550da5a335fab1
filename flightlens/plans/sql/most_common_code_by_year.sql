WITH c AS (
  SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, CancellationCode AS code, COUNT(*)::BIGINT AS cancellations
  FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL GROUP BY 1, 2
)
SELECT year, code, cancellations FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY cancellations DESC, code) AS rn FROM c
) WHERE rn = 1

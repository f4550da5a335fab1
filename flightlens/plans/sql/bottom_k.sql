WITH rates AS (
  SELECT UniqueCarrier AS carrier,
    SUM(CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS on_time_rate
  FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier' AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay' AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay' GROUP BY UniqueCarrier
),
r AS (SELECT *, row_number() OVER (ORDER BY on_time_rate DESC, carrier) AS rn, COUNT(*) OVER () AS n FROM rates)
SELECT (rn - (n - least(n, 3)))::BIGINT AS pos, carrier AS key, on_time_rate AS value FROM r WHERE rn > n - least(n, 3)

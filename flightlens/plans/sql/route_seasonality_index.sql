WITH m AS (
  SELECT Origin AS origin, Dest AS dest,
    CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS month,
    COUNT(*)::BIGINT AS flights
  FROM flight_records
  WHERE (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
)
SELECT origin, dest, month, flights,
  flights / (SUM(flights) OVER (PARTITION BY origin, dest) / 12.0) AS seasonality_index
FROM m

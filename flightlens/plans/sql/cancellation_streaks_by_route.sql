WITH d AS (
  SELECT DISTINCT Origin AS origin, Dest AS dest, CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS yr,
    TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END, CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END, CASE WHEN regexp_full_match(DayofMonth, '[+-]?[0-9]+') THEN TRY_CAST(DayofMonth AS INTEGER) END) AS DATE) AS day
  FROM flight_records
  WHERE Cancelled = '1' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) BETWEEN 1 AND 12
    AND (CASE WHEN regexp_full_match(DayofMonth, '[+-]?[0-9]+') THEN TRY_CAST(DayofMonth AS INTEGER) END) BETWEEN 1 AND 31
),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY origin, dest, yr ORDER BY day) AS INTEGER) AS island FROM d WHERE day IS NOT NULL),
r AS (SELECT origin, dest, yr, island, COUNT(*) AS run FROM i GROUP BY 1, 2, 3, 4)
SELECT origin, dest, CAST(yr AS INTEGER) AS year, MAX(run)::BIGINT AS longest_streak_days, SUM(run)::BIGINT AS cancellation_days
FROM r GROUP BY 1, 2, 3

WITH l AS (
  SELECT *, CAST(floor(datediff('microsecond',
      make_timestamp(CASE WHEN (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) = 12 THEN (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) + 1 ELSE (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) END, CASE WHEN (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) = 12 THEN 1 ELSE (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) + 1 END, 1, 0, 0, 0),
      loaded_at) / 86400000000.0) AS BIGINT) AS lag_days
  FROM flight_records WHERE (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) BETWEEN 1 AND 12
)
SELECT source_file, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE lag_days > 60)::BIGINT AS late_rows, MAX(lag_days)::BIGINT AS max_lag_days
FROM l GROUP BY source_file

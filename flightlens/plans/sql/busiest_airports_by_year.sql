WITH e AS (
  SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, Origin AS airport FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL
  UNION ALL
  SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER), Dest FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL
),
m AS (SELECT year, airport, COUNT(*)::BIGINT AS movements FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY movements DESC, airport) AS INTEGER) AS rank FROM m)
SELECT year, rank, airport, movements FROM r WHERE rank <= 10

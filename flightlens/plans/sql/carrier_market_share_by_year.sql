WITH c AS (
  SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS year, UniqueCarrier AS carrier, COUNT(*)::BIGINT AS flights
  FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND (CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) IS NOT NULL GROUP BY 1, 2
)
SELECT year, carrier, flights, flights::DOUBLE / SUM(flights) OVER (PARTITION BY year) AS share FROM c

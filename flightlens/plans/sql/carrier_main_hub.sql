WITH c AS (SELECT UniqueCarrier AS carrier, Origin AS hub, COUNT(*)::BIGINT AS n FROM flight_records WHERE Year IS DISTINCT FROM 'Year' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY n DESC, hub) AS rn, SUM(n) OVER (PARTITION BY carrier)::BIGINT AS departures FROM c)
SELECT carrier, hub, departures, n AS hub_departures, n::DOUBLE / departures AS hub_share FROM r WHERE rn = 1

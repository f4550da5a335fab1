WITH c AS (SELECT UniqueCarrier AS carrier, Origin AS hub, COUNT(*) AS n FROM flight_records WHERE Year IS DISTINCT FROM 'Year' GROUP BY 1, 2),
h AS (SELECT carrier, hub FROM (SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY n DESC, hub) AS rn FROM c) WHERE rn = 1)
SELECT f.UniqueCarrier AS carrier, f.Origin AS hub, CAST(floor((floor((CASE WHEN regexp_full_match(f.CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(f.CRSDepTime AS INTEGER) END) / 100) * 60 + (CASE WHEN regexp_full_match(f.CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(f.CRSDepTime AS INTEGER) END) % 100) / 15) * 15 AS INTEGER) AS slot_minute,
  COUNT(*)::BIGINT AS departures
FROM flight_records f JOIN h ON h.carrier = f.UniqueCarrier AND h.hub = f.Origin
WHERE f.Year IS DISTINCT FROM 'Year' AND regexp_full_match(f.CRSDepTime, '[+-]?[0-9]+')
GROUP BY 1, 2, 3

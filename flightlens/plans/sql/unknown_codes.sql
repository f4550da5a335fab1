WITH r AS (SELECT * FROM flight_records WHERE Year IS DISTINCT FROM 'Year'),
c AS (SELECT UniqueCarrier AS code, COUNT(*)::BIGINT AS rows FROM r WHERE UniqueCarrier <> 'NA' GROUP BY 1),
a AS (
  SELECT code, COUNT(*)::BIGINT AS rows FROM (
    SELECT Origin AS code FROM r WHERE Origin <> 'NA'
    UNION ALL SELECT Dest FROM r WHERE Dest <> 'NA' AND Dest IS DISTINCT FROM Origin
  ) GROUP BY 1
)
SELECT 'carrier' AS kind, code, rows FROM c WHERE code NOT IN (SELECT Code FROM carrier_codes)
UNION ALL
SELECT 'airport', code, rows FROM a WHERE code NOT IN (SELECT iata FROM airport_codes)

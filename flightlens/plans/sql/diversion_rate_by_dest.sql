SELECT Dest AS dest, COUNT(*)::BIGINT AS flights, COUNT(*) FILTER (WHERE Diverted = '1')::BIGINT AS diverted,
  (COUNT(*) FILTER (WHERE Diverted = '1'))::DOUBLE / COUNT(*) AS diversion_rate
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Diverted IN ('0', '1') GROUP BY Dest

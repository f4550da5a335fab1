SELECT UniqueCarrier AS carrier,
  COUNT(*) FILTER (WHERE CancellationCode = 'A')::BIGINT AS code_a,
  COUNT(*) FILTER (WHERE CancellationCode = 'B')::BIGINT AS code_b,
  COUNT(*) FILTER (WHERE CancellationCode = 'C')::BIGINT AS code_c,
  COUNT(*) FILTER (WHERE CancellationCode = 'D')::BIGINT AS code_d,
  COUNT(*) FILTER (WHERE CancellationCode IS NULL OR CancellationCode NOT IN ('A', 'B', 'C', 'D'))::BIGINT AS code_other,
  COUNT(*)::BIGINT AS total
FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Cancelled = '1'
GROUP BY UniqueCarrier

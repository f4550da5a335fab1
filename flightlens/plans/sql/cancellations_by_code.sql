SELECT CancellationCode AS code, COUNT(*)::BIGINT AS cancellations FROM flight_records WHERE Cancelled = '1' AND CancellationCode NOT IN ('NA', '', 'CancellationCode') GROUP BY 1

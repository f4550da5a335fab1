SELECT Year, UniqueCarrier, CAST(ArrDelay AS INTEGER) AS ArrDelay, CAST(DepDelay AS INTEGER) AS DepDelay FROM flight_records WHERE Year <> 'NA' AND Year <> 'Year' AND UniqueCarrier <> 'NA' AND UniqueCarrier <> 'UniqueCarrier' AND ArrDelay <> 'NA' AND ArrDelay <> 'ArrDelay' AND DepDelay <> 'NA' AND DepDelay <> 'DepDelay'

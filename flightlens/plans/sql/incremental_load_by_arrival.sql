SELECT CAST(CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS INTEGER) AS Year,
  CAST(CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END AS INTEGER) AS Month,
  CAST(CASE WHEN regexp_full_match(DayofMonth, '[+-]?[0-9]+') THEN TRY_CAST(DayofMonth AS INTEGER) END AS INTEGER) AS DayofMonth,
  CAST(CASE WHEN regexp_full_match(DayOfWeek, '[+-]?[0-9]+') THEN TRY_CAST(DayOfWeek AS INTEGER) END AS INTEGER) AS DayOfWeek,
  CAST(CASE WHEN regexp_full_match(DepTime, '[+-]?[0-9]+') THEN TRY_CAST(DepTime AS INTEGER) END AS INTEGER) AS DepTime,
  CAST(CASE WHEN regexp_full_match(CRSDepTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSDepTime AS INTEGER) END AS INTEGER) AS CRSDepTime,
  CAST(CASE WHEN regexp_full_match(ArrTime, '[+-]?[0-9]+') THEN TRY_CAST(ArrTime AS INTEGER) END AS INTEGER) AS ArrTime,
  CAST(CASE WHEN regexp_full_match(CRSArrTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSArrTime AS INTEGER) END AS INTEGER) AS CRSArrTime,
  CASE WHEN UniqueCarrier <> 'NA' THEN UniqueCarrier END AS UniqueCarrier,
  CAST(CASE WHEN regexp_full_match(FlightNum, '[+-]?[0-9]+') THEN TRY_CAST(FlightNum AS INTEGER) END AS INTEGER) AS FlightNum,
  CASE WHEN TailNum <> 'NA' THEN TailNum END AS TailNum,
  CAST(CASE WHEN regexp_full_match(ActualElapsedTime, '[+-]?[0-9]+') THEN TRY_CAST(ActualElapsedTime AS INTEGER) END AS INTEGER) AS ActualElapsedTime,
  CAST(CASE WHEN regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+') THEN TRY_CAST(CRSElapsedTime AS INTEGER) END AS INTEGER) AS CRSElapsedTime,
  CAST(CASE WHEN regexp_full_match(AirTime, '[+-]?[0-9]+') THEN TRY_CAST(AirTime AS INTEGER) END AS INTEGER) AS AirTime,
  CAST(CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+') THEN TRY_CAST(ArrDelay AS INTEGER) END AS INTEGER) AS ArrDelay,
  CAST(CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END AS INTEGER) AS DepDelay,
  CASE WHEN Origin <> 'NA' THEN Origin END AS Origin,
  CASE WHEN Dest <> 'NA' THEN Dest END AS Dest,
  CAST(CASE WHEN regexp_full_match(Distance, '[+-]?[0-9]+') THEN TRY_CAST(Distance AS INTEGER) END AS INTEGER) AS Distance,
  CAST(CASE WHEN regexp_full_match(TaxiIn, '[+-]?[0-9]+') THEN TRY_CAST(TaxiIn AS INTEGER) END AS INTEGER) AS TaxiIn,
  CAST(CASE WHEN regexp_full_match(TaxiOut, '[+-]?[0-9]+') THEN TRY_CAST(TaxiOut AS INTEGER) END AS INTEGER) AS TaxiOut,
  CAST(CASE WHEN regexp_full_match(Cancelled, '[+-]?[0-9]+') THEN TRY_CAST(Cancelled AS INTEGER) END AS INTEGER) AS Cancelled,
  CASE WHEN CancellationCode <> 'NA' THEN CancellationCode END AS CancellationCode,
  CAST(CASE WHEN regexp_full_match(Diverted, '[+-]?[0-9]+') THEN TRY_CAST(Diverted AS INTEGER) END AS INTEGER) AS Diverted,
  CAST(CASE WHEN regexp_full_match(CarrierDelay, '[+-]?[0-9]+') THEN TRY_CAST(CarrierDelay AS INTEGER) END AS INTEGER) AS CarrierDelay,
  CAST(CASE WHEN regexp_full_match(WeatherDelay, '[+-]?[0-9]+') THEN TRY_CAST(WeatherDelay AS INTEGER) END AS INTEGER) AS WeatherDelay,
  CAST(CASE WHEN regexp_full_match(NASDelay, '[+-]?[0-9]+') THEN TRY_CAST(NASDelay AS INTEGER) END AS INTEGER) AS NASDelay,
  CAST(CASE WHEN regexp_full_match(SecurityDelay, '[+-]?[0-9]+') THEN TRY_CAST(SecurityDelay AS INTEGER) END AS INTEGER) AS SecurityDelay,
  CAST(CASE WHEN regexp_full_match(LateAircraftDelay, '[+-]?[0-9]+') THEN TRY_CAST(LateAircraftDelay AS INTEGER) END AS INTEGER) AS LateAircraftDelay,
  source_file, loaded_at
FROM flight_records WHERE Year IS DISTINCT FROM 'Year'

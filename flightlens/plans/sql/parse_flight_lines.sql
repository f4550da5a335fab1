WITH t AS (SELECT line_id, source_file, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text FROM flight_lines),
s AS (SELECT line_id, source_file, string_split(text, ',') AS p FROM t WHERE text <> '')
SELECT line_id, source_file, CAST(len(p) AS INTEGER) AS n_fields,
  CASE WHEN COALESCE(p[1], '') = 'NA' THEN NULL ELSE COALESCE(p[1], '') END AS Year,
  CASE WHEN COALESCE(p[2], '') = 'NA' THEN NULL ELSE COALESCE(p[2], '') END AS Month,
  CASE WHEN COALESCE(p[3], '') = 'NA' THEN NULL ELSE COALESCE(p[3], '') END AS DayofMonth,
  CASE WHEN COALESCE(p[4], '') = 'NA' THEN NULL ELSE COALESCE(p[4], '') END AS DayOfWeek,
  CASE WHEN COALESCE(p[5], '') = 'NA' THEN NULL ELSE COALESCE(p[5], '') END AS DepTime,
  CASE WHEN COALESCE(p[6], '') = 'NA' THEN NULL ELSE COALESCE(p[6], '') END AS CRSDepTime,
  CASE WHEN COALESCE(p[7], '') = 'NA' THEN NULL ELSE COALESCE(p[7], '') END AS ArrTime,
  CASE WHEN COALESCE(p[8], '') = 'NA' THEN NULL ELSE COALESCE(p[8], '') END AS CRSArrTime,
  CASE WHEN COALESCE(p[9], '') = 'NA' THEN NULL ELSE COALESCE(p[9], '') END AS UniqueCarrier,
  CASE WHEN COALESCE(p[10], '') = 'NA' THEN NULL ELSE COALESCE(p[10], '') END AS FlightNum,
  CASE WHEN COALESCE(p[11], '') = 'NA' THEN NULL ELSE COALESCE(p[11], '') END AS TailNum,
  CASE WHEN COALESCE(p[12], '') = 'NA' THEN NULL ELSE COALESCE(p[12], '') END AS ActualElapsedTime,
  CASE WHEN COALESCE(p[13], '') = 'NA' THEN NULL ELSE COALESCE(p[13], '') END AS CRSElapsedTime,
  CASE WHEN COALESCE(p[14], '') = 'NA' THEN NULL ELSE COALESCE(p[14], '') END AS AirTime,
  CASE WHEN COALESCE(p[15], '') = 'NA' THEN NULL ELSE COALESCE(p[15], '') END AS ArrDelay,
  CASE WHEN COALESCE(p[16], '') = 'NA' THEN NULL ELSE COALESCE(p[16], '') END AS DepDelay,
  CASE WHEN COALESCE(p[17], '') = 'NA' THEN NULL ELSE COALESCE(p[17], '') END AS Origin,
  CASE WHEN COALESCE(p[18], '') = 'NA' THEN NULL ELSE COALESCE(p[18], '') END AS Dest,
  CASE WHEN COALESCE(p[19], '') = 'NA' THEN NULL ELSE COALESCE(p[19], '') END AS Distance,
  CASE WHEN COALESCE(p[20], '') = 'NA' THEN NULL ELSE COALESCE(p[20], '') END AS TaxiIn,
  CASE WHEN COALESCE(p[21], '') = 'NA' THEN NULL ELSE COALESCE(p[21], '') END AS TaxiOut,
  CASE WHEN COALESCE(p[22], '') = 'NA' THEN NULL ELSE COALESCE(p[22], '') END AS Cancelled,
  CASE WHEN COALESCE(p[23], '') = 'NA' THEN NULL ELSE COALESCE(p[23], '') END AS CancellationCode,
  CASE WHEN COALESCE(p[24], '') = 'NA' THEN NULL ELSE COALESCE(p[24], '') END AS Diverted,
  CASE WHEN COALESCE(p[25], '') = 'NA' THEN NULL ELSE COALESCE(p[25], '') END AS CarrierDelay,
  CASE WHEN COALESCE(p[26], '') = 'NA' THEN NULL ELSE COALESCE(p[26], '') END AS WeatherDelay,
  CASE WHEN COALESCE(p[27], '') = 'NA' THEN NULL ELSE COALESCE(p[27], '') END AS NASDelay,
  CASE WHEN COALESCE(p[28], '') = 'NA' THEN NULL ELSE COALESCE(p[28], '') END AS SecurityDelay,
  CASE WHEN COALESCE(p[29], '') = 'NA' THEN NULL ELSE COALESCE(p[29], '') END AS LateAircraftDelay
FROM s

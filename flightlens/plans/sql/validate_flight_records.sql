WITH c AS (
  SELECT *,
    CASE WHEN Year = 'Year' THEN 'header'
         WHEN NOT COALESCE(((CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(DayofMonth, '[+-]?[0-9]+') THEN TRY_CAST(DayofMonth AS INTEGER) END) >= 1 AND (CASE WHEN regexp_full_match(DayofMonth, '[+-]?[0-9]+') THEN TRY_CAST(DayofMonth AS INTEGER) END) <= day(last_day(make_date((CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END), (CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INTEGER) END), 1)))), FALSE) THEN 'date'
         WHEN NOT COALESCE(Cancelled IN ('0', '1') AND Diverted IN ('0', '1'), FALSE) THEN 'flag'
         WHEN NOT COALESCE((ArrDelay = 'NA' OR regexp_full_match(ArrDelay, '[+-]?[0-9]+')) AND (DepDelay = 'NA' OR regexp_full_match(DepDelay, '[+-]?[0-9]+')) AND (TaxiIn = 'NA' OR regexp_full_match(TaxiIn, '[+-]?[0-9]+')) AND (TaxiOut = 'NA' OR regexp_full_match(TaxiOut, '[+-]?[0-9]+')), FALSE) THEN 'number'
         WHEN NOT COALESCE(regexp_full_match(Origin, '[A-Z]{3}') AND regexp_full_match(Dest, '[A-Z]{3}'), FALSE) THEN 'airport'
    END AS reason
  FROM flight_records
)
SELECT reason, source_file, loaded_at, Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin FROM c WHERE reason IS NOT NULL

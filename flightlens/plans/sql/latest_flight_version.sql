SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
    ORDER BY loaded_at DESC, Year DESC NULLS LAST, Month DESC NULLS LAST, DayofMonth DESC NULLS LAST, DayOfWeek DESC NULLS LAST, DepTime DESC NULLS LAST, CRSDepTime DESC NULLS LAST, ArrTime DESC NULLS LAST, CRSArrTime DESC NULLS LAST, UniqueCarrier DESC NULLS LAST, FlightNum DESC NULLS LAST, TailNum DESC NULLS LAST, ActualElapsedTime DESC NULLS LAST, CRSElapsedTime DESC NULLS LAST, AirTime DESC NULLS LAST, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST, Origin DESC NULLS LAST, Dest DESC NULLS LAST, Distance DESC NULLS LAST, TaxiIn DESC NULLS LAST, TaxiOut DESC NULLS LAST, Cancelled DESC NULLS LAST, CancellationCode DESC NULLS LAST, Diverted DESC NULLS LAST, CarrierDelay DESC NULLS LAST, WeatherDelay DESC NULLS LAST, NASDelay DESC NULLS LAST, SecurityDelay DESC NULLS LAST, LateAircraftDelay DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM flight_records WHERE Year IS DISTINCT FROM 'Year'
) WHERE rn = 1

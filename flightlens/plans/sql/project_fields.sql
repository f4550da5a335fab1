SELECT Year, UniqueCarrier, ArrDelay, DepDelay FROM flight_records

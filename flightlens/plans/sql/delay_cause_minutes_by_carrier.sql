WITH s AS (
  SELECT UniqueCarrier AS carrier, COUNT(*)::BIGINT AS rows,
    SUM(CAST(CarrierDelay AS BIGINT))::BIGINT AS carrier_min,
    SUM(CAST(WeatherDelay AS BIGINT))::BIGINT AS weather_min,
    SUM(CAST(NASDelay AS BIGINT))::BIGINT AS nas_min,
    SUM(CAST(SecurityDelay AS BIGINT))::BIGINT AS security_min,
    SUM(CAST(LateAircraftDelay AS BIGINT))::BIGINT AS late_aircraft_min
  FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(CarrierDelay, '[+-]?[0-9]+') AND regexp_full_match(WeatherDelay, '[+-]?[0-9]+') AND regexp_full_match(NASDelay, '[+-]?[0-9]+') AND regexp_full_match(SecurityDelay, '[+-]?[0-9]+') AND regexp_full_match(LateAircraftDelay, '[+-]?[0-9]+')
  GROUP BY UniqueCarrier
)
SELECT *, CASE WHEN carrier_min + weather_min + nas_min + security_min + late_aircraft_min <> 0
  THEN late_aircraft_min::DOUBLE / (carrier_min + weather_min + nas_min + security_min + late_aircraft_min) END AS late_aircraft_share
FROM s

WITH dated AS (
    SELECT *, try_cast(Year AS INT) AS y FROM flight_records
    WHERE regexp_full_match(Year, '[+-]?[0-9]+') AND try_cast(Year AS INT) IS NOT NULL),
states AS (
    SELECT 'published' AS view, * FROM dated WHERE loaded_at < make_timestamp(y + 1, 3, 1, 0, 0, 0)
    UNION ALL SELECT 'current', * FROM dated),
latest AS (
    SELECT * FROM states QUALIFY row_number() OVER (
        PARTITION BY view, Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
        ORDER BY loaded_at DESC, DayOfWeek DESC NULLS LAST, DepTime DESC NULLS LAST, ArrTime DESC NULLS LAST, CRSArrTime DESC NULLS LAST,
            TailNum DESC NULLS LAST, ActualElapsedTime DESC NULLS LAST, CRSElapsedTime DESC NULLS LAST, AirTime DESC NULLS LAST,
            ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST) = 1),
rates AS (
    SELECT view, y AS year, UniqueCarrier AS carrier, count(*) AS flights,
        avg(CASE WHEN CAST(ArrDelay AS BIGINT) + CAST(DepDelay AS BIGINT) <= 15 THEN 1 ELSE 0 END) AS rate
    FROM latest WHERE UniqueCarrier NOT IN ('NA', 'UniqueCarrier')
        AND regexp_full_match(ArrDelay, '[+-]?[0-9]+') AND regexp_full_match(DepDelay, '[+-]?[0-9]+')
    GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY view, year ORDER BY rate DESC, carrier) AS INT) AS place FROM rates)
SELECT year, carrier, coalesce(p.flights, 0) AS published_flights, p.rate AS published_rate, p.place AS published_rank,
    coalesce(c.flights, 0) AS current_flights, c.rate AS current_rate, c.place AS current_rank
FROM (SELECT * FROM ranked WHERE view = 'published') p
FULL JOIN (SELECT * FROM ranked WHERE view = 'current') c USING (year, carrier)

WITH r AS (SELECT Origin AS origin, Dest AS dest, COUNT(*)::BIGINT AS flights FROM flight_records WHERE Year IS DISTINCT FROM 'Year' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS pos, origin, dest, flights
FROM r ORDER BY flights DESC, origin, dest LIMIT 10

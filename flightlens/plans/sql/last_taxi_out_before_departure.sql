WITH legs AS (
    SELECT min(leg_id) AS leg_id, * EXCLUDE (leg_id) FROM aircraft_legs WHERE out_at IS NOT NULL GROUP BY ALL),
take_offs AS (SELECT *, out_at + to_minutes(taxi_out) AS off_at FROM legs WHERE taxi_out IS NOT NULL),
seen AS (
    SELECT a.leg_id, max(row(b.off_at, b.out_at, b.leg_id, b.taxi_out)) AS last
    FROM legs a JOIN take_offs b ON a.origin = b.origin AND b.off_at <= a.out_at AND a.leg_id != b.leg_id
    GROUP BY a.leg_id)
SELECT leg_id, origin, out_at, taxi_out, last[3] AS seen_leg_id, last[4] AS seen_taxi_out,
    CAST(floor(epoch(out_at - last[1]) / 60) AS BIGINT) AS minutes_ago
FROM legs LEFT JOIN seen USING (leg_id)

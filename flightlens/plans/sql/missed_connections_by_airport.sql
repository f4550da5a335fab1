WITH legs AS (SELECT min(leg_id) AS leg_id, * EXCLUDE (leg_id) FROM aircraft_legs GROUP BY ALL)
SELECT a.dest AS airport, count(*) AS connections,
    count(*) FILTER (b.out_at < a.in_at + INTERVAL 30 MINUTE) AS missed,
    count(*) FILTER (b.out_at < a.in_at + INTERVAL 30 MINUTE) / count(*) AS missed_rate
FROM legs a JOIN legs b ON a.dest = b.origin
    AND b.sched_out BETWEEN a.sched_in + INTERVAL 45 MINUTE AND a.sched_in + INTERVAL 180 MINUTE
WHERE a.tail_num != b.tail_num AND b.dest != a.origin AND a.in_at IS NOT NULL AND b.out_at IS NOT NULL
GROUP BY a.dest

WITH RECURSIVE f AS (SELECT Origin AS src, Dest AS dst FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Cancelled IS DISTINCT FROM '1' AND Origin <> Dest),
e AS (SELECT DISTINCT src, dst FROM f),
hub AS (SELECT src AS node FROM f GROUP BY src ORDER BY COUNT(*) DESC, src LIMIT 1),
nn AS (SELECT COUNT(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e)),
walk(node, hops) AS (
  SELECT node, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.hops + 1 < (SELECT n FROM nn)
)
SELECT node AS airport, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY node

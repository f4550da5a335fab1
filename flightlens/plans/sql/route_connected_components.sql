WITH RECURSIVE f AS (SELECT Origin AS src, Dest AS dst FROM flight_records WHERE Year IS DISTINCT FROM 'Year' AND Cancelled IS DISTINCT FROM '1' AND Origin <> Dest),
u AS (SELECT src, dst FROM f UNION SELECT dst, src FROM f),
nodes AS (SELECT DISTINCT src AS node FROM u),
reach(s, n) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.s, u.dst FROM reach r JOIN u ON u.src = r.n
),
comp AS (SELECT s AS airport, MIN(n) AS component FROM reach GROUP BY s)
SELECT airport, component, COUNT(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM comp

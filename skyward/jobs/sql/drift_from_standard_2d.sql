WITH points AS (SELECT set_id, x, y FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
corners AS (SELECT DISTINCT * FROM points WHERE set_id <> 1),
shares AS (
  SELECT c.set_id, c.x, c.y, p.set_id = 1 AS standard, count(*) AS n,
         count(*) FILTER (p.x >= c.x AND p.y >= c.y) / count(*) AS a, count(*) FILTER (p.x >= c.x AND p.y < c.y) / count(*) AS b,
         count(*) FILTER (p.x < c.x AND p.y >= c.y) / count(*) AS c, count(*) FILTER (p.x < c.x AND p.y < c.y) / count(*) AS d
  FROM corners c JOIN points p ON p.set_id IN (1, c.set_id)
  GROUP BY ALL
)
SELECT o.set_id, max(o.n) AS rows, max(greatest(abs(o.a - s.a), abs(o.b - s.b), abs(o.c - s.c), abs(o.d - s.d))) AS distance
FROM shares o JOIN shares s ON o.set_id = s.set_id AND o.x = s.x AND o.y = s.y AND NOT o.standard AND s.standard
GROUP BY o.set_id

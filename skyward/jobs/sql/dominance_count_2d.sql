-- greater_count per complete row: weighted distinct points of the same group joined on the pareto dominance condition
WITH p AS (SELECT set_id, index, x, y FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
w AS (SELECT set_id, x, y, count(*) AS w FROM p GROUP BY ALL),
c AS (
  SELECT q.set_id, q.x, q.y, CAST(sum(d.w) AS BIGINT) AS c
  FROM w q JOIN w d ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y)
  GROUP BY ALL
)
SELECT p.set_id, p.index, p.x, p.y, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM p LEFT JOIN c USING (set_id, x, y)

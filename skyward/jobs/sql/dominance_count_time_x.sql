-- greater_count per complete row: weighted distinct points of the same group joined on the pareto dominance condition
WITH p AS (SELECT set_id, index, made_at, x FROM points_2d WHERE made_at IS NOT NULL AND x IS NOT NULL),
w AS (SELECT set_id, made_at, x, count(*) AS w FROM p GROUP BY ALL),
c AS (
  SELECT q.set_id, q.made_at, q.x, CAST(sum(d.w) AS BIGINT) AS c
  FROM w q JOIN w d ON d.set_id = q.set_id AND d.made_at >= q.made_at AND d.x >= q.x AND (d.made_at <> q.made_at OR d.x <> q.x)
  GROUP BY ALL
)
SELECT p.set_id, p.index, p.made_at, p.x, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM p LEFT JOIN c USING (set_id, made_at, x)

-- Every point of the other sets counted against the points of the standard set 1
WITH p AS (SELECT set_id, index, x, y FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT x, y, count(*) AS w FROM p WHERE set_id = 1 GROUP BY ALL),
q AS (SELECT DISTINCT x, y FROM p WHERE set_id <> 1),
c AS (SELECT q.x, q.y, CAST(sum(s.w) AS BIGINT) AS c FROM q JOIN s
      ON s.x >= q.x AND s.y >= q.y AND (s.x <> q.x OR s.y <> q.y) GROUP BY ALL)
SELECT p.set_id, p.index, p.x, p.y, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM p LEFT JOIN c USING (x, y) WHERE p.set_id <> 1

-- Counts of complete 2D rows per set, with the latest load date among the row and the rows it counts
WITH p AS (SELECT set_id, index, x, y, CAST(loaded_at AS DATE) AS day FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
w AS (SELECT set_id, x, y, count(*) AS w, max(day) AS md FROM p GROUP BY ALL),
c AS (SELECT q.set_id, q.x, q.y, sum(d.w) AS c, max(d.md) AS m FROM w q JOIN w d
      ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y) GROUP BY ALL)
SELECT p.set_id, p.index, p.x, p.y, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count,
       greatest(p.day, coalesce(c.m, p.day)) AS updated_on
FROM p LEFT JOIN c USING (set_id, x, y)

-- Per 3D set, the rows dominated by fewer than 5 rows of the set
WITH p AS (SELECT set_id, index, x, y, z FROM points_3d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
w AS (SELECT set_id, x, y, z, count(*) AS w FROM p GROUP BY ALL),
c AS (SELECT q.set_id, q.x, q.y, q.z, CAST(sum(d.w) AS BIGINT) AS c FROM w q JOIN w d
      ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND d.z >= q.z
     AND (d.x <> q.x OR d.y <> q.y OR d.z <> q.z) GROUP BY ALL),
g AS (SELECT p.set_id, p.index, p.x, p.y, p.z, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
      FROM p LEFT JOIN c USING (set_id, x, y, z))
SELECT set_id, index, x, y, z, greater_count FROM g WHERE greater_count < 5

-- Per point set, rows, sum, maximum and number of zeros of the dominance counts
WITH s2 AS (
WITH p AS (SELECT set_id, index, x, y FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
w AS (SELECT set_id, x, y, count(*) AS w FROM p GROUP BY ALL),
c AS (SELECT q.set_id, q.x, q.y, CAST(sum(d.w) AS BIGINT) AS c FROM w q JOIN w d
      ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y) GROUP BY ALL),
g AS (SELECT p.set_id, p.index, p.x, p.y, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
      FROM p LEFT JOIN c USING (set_id, x, y))
SELECT set_id, greater_count FROM g),
s3 AS (
WITH p AS (SELECT set_id, index, x, y, z FROM points_3d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
w AS (SELECT set_id, x, y, z, count(*) AS w FROM p GROUP BY ALL),
c AS (SELECT q.set_id, q.x, q.y, q.z, CAST(sum(d.w) AS BIGINT) AS c FROM w q JOIN w d
      ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND d.z >= q.z
     AND (d.x <> q.x OR d.y <> q.y OR d.z <> q.z) GROUP BY ALL),
g AS (SELECT p.set_id, p.index, p.x, p.y, p.z, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
      FROM p LEFT JOIN c USING (set_id, x, y, z))
SELECT set_id, greater_count FROM g)
SELECT 2 AS dims, set_id, count(*) AS rows, CAST(sum(greater_count) AS BIGINT) AS sum_count,
       max(greater_count) AS max_count, CAST(sum(CASE WHEN greater_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_count
FROM s2 GROUP BY set_id
UNION ALL
SELECT 3, set_id, count(*), CAST(sum(greater_count) AS BIGINT), max(greater_count),
       CAST(sum(CASE WHEN greater_count = 0 THEN 1 ELSE 0 END) AS BIGINT)
FROM s3 GROUP BY set_id

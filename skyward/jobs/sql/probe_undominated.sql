-- Query points that no data row of their set dominates
WITH pr AS (SELECT DISTINCT p.probe_id, p.set_id, s.dims, p.x, p.y, p.z FROM probe_points p
            JOIN point_sets s ON s.set_id = p.set_id),
p2 AS (SELECT * FROM pr WHERE dims = 2 AND x IS NOT NULL AND y IS NOT NULL),
p3 AS (SELECT * FROM pr WHERE dims = 3 AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT probe_id, set_id, dims FROM p2 q WHERE NOT EXISTS (
  SELECT 1 FROM points_2d d WHERE d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y))
UNION ALL
SELECT probe_id, set_id, dims FROM p3 q WHERE NOT EXISTS (
  SELECT 1 FROM points_3d d WHERE d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND d.z >= q.z
   AND (d.x <> q.x OR d.y <> q.y OR d.z <> q.z))

-- For each 2D query point, the data rows of its set that dominate it
WITH pr AS (SELECT DISTINCT p.probe_id, p.set_id, p.x, p.y FROM probe_points p
            JOIN point_sets s ON s.set_id = p.set_id AND s.dims = 2
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL),
w AS (SELECT set_id, x, y, count(*) AS w FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL)
SELECT pr.probe_id, pr.set_id, pr.x, pr.y,
       CAST(coalesce(sum(w.w), 0) AS BIGINT) AS greater_count
FROM pr LEFT JOIN w ON w.set_id = pr.set_id AND w.x >= pr.x AND w.y >= pr.y AND (w.x <> pr.x OR w.y <> pr.y)
GROUP BY ALL

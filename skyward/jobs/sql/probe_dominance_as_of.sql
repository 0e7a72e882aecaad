-- For each 2D query point, the data rows of its set loaded by its ask time that dominate it
WITH pr AS (SELECT DISTINCT p.probe_id, p.set_id, p.x, p.y, p.asked_at FROM probe_points p
            JOIN point_sets s ON s.set_id = p.set_id AND s.dims = 2
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL)
SELECT pr.probe_id, pr.set_id, pr.asked_at, CAST(count(d.set_id) AS BIGINT) AS greater_count
FROM pr LEFT JOIN points_2d d
  ON d.set_id = pr.set_id AND d.x IS NOT NULL AND d.y IS NOT NULL AND d.loaded_at <= pr.asked_at
 AND d.x >= pr.x AND d.y >= pr.y AND (d.x <> pr.x OR d.y <> pr.y)
GROUP BY ALL

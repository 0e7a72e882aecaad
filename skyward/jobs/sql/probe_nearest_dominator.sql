SELECT probe_id, set_id, dims, near_x, near_y, near_z, CAST(distance AS DECIMAL(38, 0)) AS distance FROM (
  SELECT DISTINCT ON (probe_id) p.probe_id, p.set_id, s.dims, d.x AS near_x, d.y AS near_y, CAST(NULL AS BIGINT) AS near_z,
         (CAST(d.x AS DECIMAL(38, 0)) - p.x) + (CAST(d.y AS DECIMAL(38, 0)) - p.y) AS distance
  FROM probe_points p JOIN point_sets s ON s.set_id = p.set_id AND s.dims = 2
  LEFT JOIN points_2d d ON d.set_id = p.set_id AND d.x >= p.x AND d.y >= p.y
    AND (d.x, d.y) <> (p.x, p.y)
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL
  ORDER BY probe_id, distance, near_x, near_y
)
UNION ALL
SELECT probe_id, set_id, dims, near_x, near_y, near_z, CAST(distance AS DECIMAL(38, 0)) AS distance FROM (
  SELECT DISTINCT ON (probe_id) p.probe_id, p.set_id, s.dims, d.x AS near_x, d.y AS near_y, d.z AS near_z,
         (CAST(d.x AS DECIMAL(38, 0)) - p.x) + (CAST(d.y AS DECIMAL(38, 0)) - p.y) + (CAST(d.z AS DECIMAL(38, 0)) - p.z) AS distance
  FROM probe_points p JOIN point_sets s ON s.set_id = p.set_id AND s.dims = 3
  LEFT JOIN points_3d d ON d.set_id = p.set_id AND d.x >= p.x AND d.y >= p.y AND d.z >= p.z
    AND (d.x, d.y, d.z) <> (p.x, p.y, p.z)
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND p.z IS NOT NULL
  ORDER BY probe_id, distance, near_x, near_y
)

WITH rows AS (
  SELECT 2 AS dims, set_id, index, x, y, CAST(NULL AS BIGINT) AS z, made_at, loaded_at FROM points_2d
  UNION ALL
  SELECT 3, set_id, index, x, y, z, made_at, loaded_at FROM points_3d
), clean AS (
  SELECT r.dims, r.set_id, r.index, r.x, r.y, r.z
  FROM rows r JOIN point_sets s ON s.set_id = r.set_id AND s.dims = r.dims
  WHERE r.index IS NOT NULL AND r.x >= lo AND r.x < hi AND r.y >= lo AND r.y < hi AND (r.dims = 2 OR (r.z >= lo AND r.z < hi))
  QUALIFY row_number() OVER (PARTITION BY r.dims, r.set_id, r.index ORDER BY loaded_at DESC, made_at DESC, x DESC, y DESC, z DESC) = 1
)
SELECT *, (SELECT count(*) FROM clean d
           WHERE d.dims = q.dims AND d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND coalesce(d.z >= q.z, true)
             AND (d.x, d.y, coalesce(d.z, 0)) <> (q.x, q.y, coalesce(q.z, 0))) AS greater_count
FROM clean q

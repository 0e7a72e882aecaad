-- CSV lines per point set: one header (also without rows), then one line per row with index and coordinates set
WITH p2 AS (SELECT set_id, index, x, y FROM points_2d WHERE index IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
p3 AS (SELECT set_id, index, x, y, z FROM points_3d
       WHERE index IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT DISTINCT 2 AS dims, set_id, true AS is_header, 'index,x,y' AS line FROM points_2d
UNION ALL
SELECT 2, set_id, false, CAST(index AS VARCHAR) || ',' || CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR) FROM p2
UNION ALL
SELECT DISTINCT 3, set_id, true, 'index,x,y,z' FROM points_3d
UNION ALL
SELECT 3, set_id, false, CAST(index AS VARCHAR) || ',' || CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR) || ',' || CAST(z AS VARCHAR) FROM p3

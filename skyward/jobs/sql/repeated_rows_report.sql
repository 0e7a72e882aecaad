-- Rows present more than once, equal in every column, nulls equal
WITH b AS (
  SELECT 2 AS dims, set_id, index, x, y, CAST(NULL AS BIGINT) AS z, source, made_at, loaded_at FROM points_2d
  UNION ALL
  SELECT 3, set_id, index, x, y, z, source, made_at, loaded_at FROM points_3d)
SELECT *, count(*) AS copies FROM b GROUP BY ALL HAVING count(*) >= 2

-- Point ids held by two or more rows of a set, with distinct rows and distinct points among them
WITH b AS (
  SELECT 2 AS dims, set_id, index, x, y, CAST(NULL AS BIGINT) AS z, source, made_at, loaded_at FROM points_2d
  UNION ALL
  SELECT 3, set_id, index, x, y, z, source, made_at, loaded_at FROM points_3d)
SELECT dims, set_id, index, count(*) AS rows,
       CAST(count(DISTINCT (x, y, z, source, made_at, loaded_at)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT (x, y, z)) AS BIGINT) AS distinct_points
FROM b WHERE index IS NOT NULL GROUP BY ALL HAVING count(*) >= 2

-- Per set: all rows, complete rows, distinct complete points, first and last load time
SELECT 2 AS dims, set_id, count(*) AS rows,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS complete_rows,
       CAST(count(DISTINCT (x, y)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS distinct_points,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM points_2d GROUP BY set_id
UNION ALL
SELECT 3, set_id, count(*),
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) AS BIGINT),
       CAST(count(DISTINCT (x, y, z)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) AS BIGINT),
       min(loaded_at), max(loaded_at)
FROM points_3d GROUP BY set_id

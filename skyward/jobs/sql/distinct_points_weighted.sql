-- Distinct complete 2D points per set with the number of rows holding them
SELECT set_id, x, y, count(*) AS weight FROM points_2d
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL

-- Per 2D set, rows with a larger x and rows with at least the row's x
SELECT set_id, index, x, y,
       count(*) OVER (PARTITION BY set_id ORDER BY x DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - count(*) OVER (PARTITION BY set_id, x) AS above,
       count(*) OVER (PARTITION BY set_id ORDER BY x DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_above
FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL

-- points_2d rows with no null in any column
SELECT * FROM points_2d
WHERE set_id IS NOT NULL AND index IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  AND source IS NOT NULL AND made_at IS NOT NULL AND loaded_at IS NOT NULL

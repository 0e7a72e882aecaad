-- Rows loaded more than one hour after they were made, with the delay in whole seconds
WITH b AS (
  SELECT 2 AS dims, set_id, index, made_at, loaded_at FROM points_2d
  UNION ALL
  SELECT 3, set_id, index, made_at, loaded_at FROM points_3d)
SELECT dims, set_id, index, made_at, loaded_at,
       CAST(floor(date_diff('microsecond', made_at, loaded_at) / 1000000) AS BIGINT) AS delay_seconds
FROM b WHERE date_diff('microsecond', made_at, loaded_at) > 3600000000

WITH points AS (SELECT * FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL),
history AS (
  SELECT set_id, index, x, y, loaded_at AS valid_from,
         (SELECT min(d.loaded_at) FROM points d
          WHERE d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x, d.y) <> (q.x, q.y)) AS valid_to
  FROM points q
)
SELECT * FROM history WHERE valid_to IS NULL OR valid_to > valid_from

WITH points AS (
  SELECT 2 AS dims, set_id, lower(trim(source)) AS source, x, y, 0 AS z FROM points_2d
  UNION ALL
  SELECT 3, set_id, lower(trim(source)), x, y, z FROM points_3d
),
rows AS (
  SELECT row_number() OVER () AS id, * FROM points
  WHERE source IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
pairs AS (
  SELECT w.dims, w.source AS winner, l.source AS loser
  FROM rows w JOIN rows l ON w.dims = l.dims AND w.set_id = l.set_id AND w.source <> l.source
    AND w.x >= l.x AND w.y >= l.y AND w.z >= l.z AND (w.x, w.y, w.z) <> (l.x, l.y, l.z)
),
sizes AS (SELECT dims, source, count(*) AS rows FROM rows GROUP BY ALL),
won AS (SELECT dims, winner AS source, count(*) AS n FROM pairs GROUP BY ALL),
lost AS (SELECT dims, loser AS source, count(*) AS n FROM pairs GROUP BY ALL)
SELECT dims, source, rows, coalesce(won.n, 0) AS wins, coalesce(lost.n, 0) AS losses,
       coalesce(won.n, 0) / nullif(coalesce(won.n, 0) + coalesce(lost.n, 0), 0) AS win_share
FROM sizes LEFT JOIN won USING (dims, source) LEFT JOIN lost USING (dims, source)

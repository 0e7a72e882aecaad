WITH rows AS (
  SELECT 2 AS dims, set_id, 'x,y' AS axes, x AS a, y AS b FROM points_2d
  UNION ALL SELECT 3, set_id, 'x,y', x, y FROM points_3d
  UNION ALL SELECT 3, set_id, 'x,z', x, z FROM points_3d
  UNION ALL SELECT 3, set_id, 'y,z', y, z FROM points_3d
), numbered AS (SELECT *, row_number() OVER () AS i FROM rows WHERE a IS NOT NULL AND b IS NOT NULL
), pairs AS (
  SELECT p.dims, p.set_id, p.axes, count(q.i) FILTER (p.a <> q.a) AS on_a, count(q.i) FILTER (p.b <> q.b) AS on_b,
         count(q.i) FILTER ((p.a > q.a AND p.b > q.b) OR (p.a < q.a AND p.b < q.b)) AS concordant,
         count(q.i) FILTER ((p.a > q.a AND p.b < q.b) OR (p.a < q.a AND p.b > q.b)) AS discordant
  FROM numbered p LEFT JOIN numbered q ON p.dims = q.dims AND p.set_id = q.set_id AND p.axes = q.axes AND p.i < q.i
  GROUP BY ALL
)
SELECT dims, set_id, axes, concordant, discordant,
       CASE WHEN on_a > 0 AND on_b > 0 THEN (concordant - discordant) / sqrt(CAST(on_a AS DOUBLE) * on_b) END AS tau
FROM pairs

-- Values outside the declared range of their set, and rows of sets missing from the catalogue
WITH b AS (
  SELECT 2 AS dims, set_id, index, x, y, CAST(NULL AS BIGINT) AS z FROM points_2d
  UNION ALL
  SELECT 3, set_id, index, x, y, z FROM points_3d),
k AS (SELECT b.*, s.lo, s.hi FROM b JOIN point_sets s USING (set_id)),
a AS (
  SELECT dims, set_id, index, 'x' AS axis, x AS value, lo, hi FROM k
  UNION ALL SELECT dims, set_id, index, 'y', y, lo, hi FROM k
  UNION ALL SELECT dims, set_id, index, 'z', z, lo, hi FROM k)
SELECT dims, set_id, index, axis, value FROM a WHERE value IS NOT NULL AND (value < lo OR value >= hi)
UNION ALL
SELECT dims, set_id, index, 'unknown_set', CAST(NULL AS BIGINT) FROM b
WHERE set_id NOT IN (SELECT set_id FROM point_sets)

-- Query points that cannot be answered, with the first reason that applies
WITH p AS (SELECT DISTINCT * FROM probe_points),
j AS (SELECT p.*, s.dims FROM p LEFT JOIN point_sets s USING (set_id)),
r AS (SELECT probe_id, set_id,
        CASE WHEN dims IS NULL THEN 'unknown_set'
             WHEN x IS NULL OR y IS NULL OR (dims = 3 AND z IS NULL) THEN 'missing_coordinate'
             WHEN dims = 2 AND z IS NOT NULL THEN 'extra_z' END AS reason FROM j)
SELECT * FROM r WHERE reason IS NOT NULL

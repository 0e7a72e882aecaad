-- Report lines per 2D set: the number of elements, then one line per complete row with its count
WITH p AS (SELECT set_id, index, x, y FROM points_2d WHERE index IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
w AS (SELECT set_id, x, y, count(*) AS w FROM p GROUP BY ALL),
c AS (SELECT q.set_id, q.x, q.y, sum(d.w) AS c FROM w q JOIN w d
      ON d.set_id = q.set_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y) GROUP BY ALL)
SELECT set_id, 'Number of elements: ' || CAST(count(*) AS VARCHAR) AS line FROM p GROUP BY set_id
UNION ALL
SELECT p.set_id, CAST(p.index AS VARCHAR) || '(' || CAST(p.x AS VARCHAR) || ', ' || CAST(p.y AS VARCHAR) || '): '
       || CAST(CAST(coalesce(c.c, 0) AS BIGINT) AS VARCHAR) || ' greater elements.'
FROM p LEFT JOIN c USING (set_id, x, y)

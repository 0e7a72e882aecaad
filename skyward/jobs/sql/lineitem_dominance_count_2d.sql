-- For each line item, the line items with at least its quantity and extended price, larger on one
WITH l AS (SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice FROM lineitem
           WHERE l_quantity IS NOT NULL AND NOT isnan(l_quantity)
             AND l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice)),
w AS (SELECT l_quantity, l_extendedprice, count(*) AS w FROM l GROUP BY ALL),
c AS (
  SELECT q.l_quantity, q.l_extendedprice, CAST(sum(d.w) AS BIGINT) AS c
  FROM w q JOIN w d ON d.l_quantity >= q.l_quantity AND d.l_extendedprice >= q.l_extendedprice
   AND (d.l_quantity <> q.l_quantity OR d.l_extendedprice <> q.l_extendedprice)
  GROUP BY ALL
)
SELECT l.l_orderkey, l.l_linenumber, l.l_quantity, l.l_extendedprice, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM l LEFT JOIN c USING (l_quantity, l_extendedprice)

-- For each line item, the line items with at least its quantity, discount and tax, larger on one
WITH l AS (SELECT l_orderkey, l_linenumber, l_quantity, l_discount, l_tax FROM lineitem
           WHERE l_quantity IS NOT NULL AND NOT isnan(l_quantity) AND l_discount IS NOT NULL
             AND NOT isnan(l_discount) AND l_tax IS NOT NULL AND NOT isnan(l_tax)),
w AS (SELECT l_quantity, l_discount, l_tax, count(*) AS w FROM l GROUP BY ALL),
c AS (
  SELECT q.l_quantity, q.l_discount, q.l_tax, CAST(sum(d.w) AS BIGINT) AS c
  FROM w q JOIN w d ON d.l_quantity >= q.l_quantity AND d.l_discount >= q.l_discount AND d.l_tax >= q.l_tax
   AND (d.l_quantity <> q.l_quantity OR d.l_discount <> q.l_discount OR d.l_tax <> q.l_tax)
  GROUP BY ALL
)
SELECT l.l_orderkey, l.l_linenumber, l.l_quantity, l.l_discount, l.l_tax, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM l LEFT JOIN c USING (l_quantity, l_discount, l_tax)

WITH spent AS (
  SELECT c_custkey, c_mktsegment, max(o_orderdate) AS last_order, count(*) AS orders,
         CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(28, 2))) AS DECIMAL(38, 2)) AS spend
  FROM customer JOIN orders ON o_custkey = c_custkey
  WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
  GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM spent d
           WHERE d.c_mktsegment IS NOT DISTINCT FROM q.c_mktsegment
             AND d.last_order >= q.last_order AND d.orders >= q.orders AND d.spend >= q.spend
             AND (d.last_order, d.orders, d.spend) <> (q.last_order, q.orders, q.spend)) AS greater_count
FROM spent q

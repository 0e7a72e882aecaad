-- For each order, the orders at least as recent and as large, better on one
SELECT q.o_orderkey, CAST(count(d.o_orderkey) AS BIGINT) AS greater_count
FROM orders q
LEFT JOIN orders d
  ON d.o_orderdate >= q.o_orderdate AND d.o_totalprice >= q.o_totalprice
 AND (d.o_orderdate > q.o_orderdate OR d.o_totalprice > q.o_totalprice)
WHERE q.o_orderdate IS NOT NULL AND q.o_totalprice IS NOT NULL AND NOT isnan(q.o_totalprice)
GROUP BY q.o_orderkey

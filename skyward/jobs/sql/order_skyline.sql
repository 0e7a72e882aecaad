-- Orders that no other order dominates on order date and total price
SELECT q.o_orderkey, q.o_orderdate, q.o_totalprice
FROM orders q
WHERE q.o_orderdate IS NOT NULL AND q.o_totalprice IS NOT NULL AND NOT isnan(q.o_totalprice)
  AND NOT EXISTS (
    SELECT 1 FROM orders d
    WHERE d.o_orderdate >= q.o_orderdate AND d.o_totalprice >= q.o_totalprice
      AND (d.o_orderdate > q.o_orderdate OR d.o_totalprice > q.o_totalprice))

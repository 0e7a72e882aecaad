-- For each supplier, the customers with at least its nation key and account balance, larger on one
SELECT s.s_suppkey, CAST(count(c.c_custkey) AS BIGINT) AS greater_count
FROM supplier s
LEFT JOIN (SELECT * FROM customer WHERE c_nationkey IS NOT NULL AND c_acctbal IS NOT NULL AND NOT isnan(c_acctbal)) c
  ON c.c_nationkey >= s.s_nationkey AND c.c_acctbal >= s.s_acctbal
 AND (c.c_nationkey <> s.s_nationkey OR c.c_acctbal <> s.s_acctbal)
WHERE s.s_nationkey IS NOT NULL AND s.s_acctbal IS NOT NULL AND NOT isnan(s.s_acctbal)
GROUP BY s.s_suppkey

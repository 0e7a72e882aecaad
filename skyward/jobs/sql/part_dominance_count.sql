-- For each part, the parts with at least its size and retail price, larger on one
SELECT q.p_partkey, CAST(count(d.p_partkey) AS BIGINT) AS greater_count
FROM part q
LEFT JOIN part d
  ON d.p_size >= q.p_size AND d.p_retailprice >= q.p_retailprice
 AND (d.p_size > q.p_size OR d.p_retailprice > q.p_retailprice)
WHERE q.p_size IS NOT NULL AND q.p_retailprice IS NOT NULL AND NOT isnan(q.p_retailprice)
GROUP BY q.p_partkey

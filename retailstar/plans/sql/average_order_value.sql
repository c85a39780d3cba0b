WITH a AS (
  SELECT st.store_name, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c, COUNT(*) AS n
  FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id GROUP BY 1
)
SELECT store_name, CASE WHEN (n) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(n) * ((2 * 1 * abs(c) + abs(n)) // (2 * abs(n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_order_value FROM a
ORDER BY avg_order_value DESC NULLS LAST, store_name NULLS LAST

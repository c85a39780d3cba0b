SELECT c.city, CAST(CAST(SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue, COUNT(*) AS n_lines,
  COUNT(DISTINCT c.customer_id) AS buyers
FROM sales_transactions s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY 1 ORDER BY 1 NULLS LAST

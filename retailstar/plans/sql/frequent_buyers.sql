SELECT c.customer_id, c.first_name, c.last_name, COUNT(*) AS total_orders,
  CAST(CAST(SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_spent
FROM sales_transactions s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3
ORDER BY SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 10

SELECT p.product_name, CAST(CAST(SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_revenue
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
GROUP BY 1 ORDER BY SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) DESC, 1 NULLS LAST LIMIT 5

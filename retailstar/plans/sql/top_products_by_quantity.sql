SELECT p.product_name, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity_sold
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5

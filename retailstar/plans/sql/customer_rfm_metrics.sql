SELECT customer_id, CAST(DATE '2025-01-01' - MAX(date) AS INTEGER) AS recency_days,
  COUNT(*) AS frequency, CAST(CAST(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monetary, MAX(date) AS last_sale_date
FROM sales_transactions GROUP BY customer_id

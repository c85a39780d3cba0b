WITH days AS (SELECT DISTINCT date AS sale_date FROM sales_transactions),
buys AS (SELECT DISTINCT date, customer_id FROM sales_transactions WHERE customer_id IS NOT NULL)
SELECT sale_date,
  count(DISTINCT customer_id) FILTER (date > sale_date - 7) AS buyers_7d,
  count(DISTINCT customer_id) FILTER (date > sale_date - 30) AS buyers_30d,
  count(DISTINCT customer_id) FILTER (date > sale_date - 90) AS buyers_90d,
  count(DISTINCT customer_id) AS buyers_365d
FROM days LEFT JOIN buys ON date BETWEEN sale_date - 364 AND sale_date
GROUP BY sale_date
